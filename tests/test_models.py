"""Tests for trained and custom models: holdout accuracy, look-ahead leakage and edge cases.

The post titles in this module are synthetic.
"""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from moodmarket.functions.literals import create_literal_df
from moodmarket.functions.text import MatchMode
from moodmarket.models import clusters, forecast, topics
from moodmarket.models.plugin import make_lazy_labeler, make_python_labeler
from moodmarket.models.sentiment import SentimentModel
from moodmarket.operators.refine import score_posts
from moodmarket.plans import learning
from moodmarket.plans.refine import Refinery
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries import equivalent_sql, learned
from moodmarket.settings import KEYWORDS, LEXICON
from moodmarket.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, rows_of
from tests.helpers import at, day, make_input_table, post

AUGUST = day("08-01")


def make_ratings_df(spark, *rows):
    return create_literal_df(spark, rows, "text string, rated_label string")


def predict_labels(spark, labeler, *titles):
    return [
        row.sentiment_label
        for row in labeler(
            create_literal_df(spark, zip(titles), "text string")
        ).collect()
    ]


def area_under_roc(scores, outcomes):
    scores = np.array(scores)
    outcomes = np.array(outcomes)
    return (
        np.sign(scores[outcomes == 1][:, None] - scores[outcomes == 0]).mean() + 1
    ) / 2


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Snapshot(spark, sample_dir)


@pytest.fixture(scope="module")
def trained(spark, sample):
    warehouse = Warehouse.scratch(spark)
    return warehouse, learning.load_or_train_sentiment_model(
        warehouse, sample.table("rated_posts"), AUGUST
    )


def test_sentiment_model_outperforms_lexicon_on_holdout_set(sample, trained):
    warehouse, _ = trained
    predictions = learning.validate_sentiment_model(
        warehouse, sample.table("rated_posts"), sample.lexicon, AUGUST
    )
    is_correct = [actual == predicted for _, actual, predicted in rows_of(predictions)]
    report = learning.reports(warehouse, f"sentiment_before_{AUGUST}").latest()
    assert report["held_out_posts"] == len(is_correct) > 200
    assert report["model_accuracy"] == pytest.approx(np.mean(is_correct))
    assert report["model_accuracy"] > max(0.85, report["lexicon_accuracy"])


def test_holdout_labels_do_not_leak_into_training(spark, warehouse):
    rows = [
        (f"old{number}", "lovely day", at("07-31 23:59:59"), None, None, "POSITIVE")
        for number in range(2)
    ]
    rows += [
        (f"new{number}", "lovely day", at("08-01"), None, None, "negative")
        for number in range(9)
    ]
    rows.append(("padded", "lovely day", at("08-02"), None, None, "negative "))
    rows.append(("textless", None, at("08-02"), None, None, "mixed"))
    predictions = learning.validate_sentiment_model(
        warehouse, make_input_table(spark, "rated_posts", rows), LEXICON, AUGUST
    )
    assert rows_of(predictions) == [
        (f"new{number}", "negative", "positive") for number in range(9)
    ]


def test_model_uses_case_insensitive_bigrams_and_handles_unseen_text(spark):
    examples = {
        "fake pump": "negative",
        "big pump": "positive",
        "fake crash": "positive",
        "big crash": "negative",
    }
    model = SentimentModel.train(make_ratings_df(spark, *list(examples.items()) * 3))
    labels = predict_labels(
        spark, model.label, "FAKE pump!", "fake crash", None, "", "never seen"
    )
    assert labels[:3] == ["negative", "positive", None]
    assert set(labels[3:]) <= {"positive", "negative"}


def test_model_respects_feature_limit_and_learns_rare_terms(spark):
    common = [(f"word{number}", "positive") for number in range(40)] * 2
    model = SentimentModel.train(
        make_ratings_df(
            spark, *common, *[("gloom", "negative")] * 70, ("a b c d e f", "mixed")
        ),
        64,
    )
    assert model.stages.stages[2].numFeatures <= 64
    assert predict_labels(spark, model.label, "gloom", "word7") == [
        "negative",
        "positive",
    ]
    model = SentimentModel.train(
        make_ratings_df(spark, *common[:3], ("seen just once", "mixed"))
    )
    assert predict_labels(spark, model.label, "seen just once") == ["mixed"]


@pytest.mark.parametrize(
    ("examples", "label"), [([], "neutral"), ([(" ", "mixed")], "mixed")]
)
def test_model_trained_on_empty_or_blank_data_predicts_after_reload(
    spark, tmp_path, examples, label
):
    SentimentModel.train(make_ratings_df(spark, *examples)).save(
        str(tmp_path / "model")
    )
    assert predict_labels(
        spark, SentimentModel.load(str(tmp_path / "model")).label, "rally", None
    ) == [label, None]


def test_saved_model_is_not_retrained(spark, trained):
    warehouse, model = trained
    reloaded = learning.load_or_train_sentiment_model(
        warehouse, make_input_table(spark, "rated_posts", []), AUGUST
    )
    assert reloaded.stages.uid == model.stages.uid


def test_streaming_labels_match_batch_labels(spark, sample_dir, sample, trained):
    batch_labels = trained[1].label(sample.bronze_posts.select("post_id", "text"))
    assert rows_of(learned.stream_model_labels(spark, sample_dir)) == rows_of(
        batch_labels
    )


def test_model_mostly_agrees_with_whole_word_lexicon_scores(sample, trained):
    labeled = trained[1].label(
        score_posts(sample.bronze_posts, sample.lexicon, MatchMode.WORD)
    )
    mode_by_score = dict(
        rows_of(labeled.groupBy("sentiment_score").agg(F.mode("sentiment_label")))
    )
    assert (mode_by_score[1], mode_by_score[-1]) == ("positive", "negative")


def test_model_labeled_fact_differs_only_in_sentiment_columns(
    spark, sample_dir, sample
):
    fact = learned.model_labeled_fact(spark, sample_dir)
    shared_columns = [
        "symbol",
        "event_date",
        "total_mentions",
        "open_price",
        "close_price",
        "price_direction",
    ]
    assert rows_of(fact.select(shared_columns)) == rows_of(
        sample.fact.select(shared_columns)
    )
    model_rows = rows_of(fact)
    lexicon_rows = rows_of(sample.fact)
    assert all(sum(row[2:5]) <= row[5] for row in model_rows)
    net_sentiments = [
        [row[2] - row[3] for row in rows] for rows in (model_rows, lexicon_rows)
    ]
    assert 0.5 < np.corrcoef(net_sentiments)[0, 1] < 1


def test_custom_model_never_receives_null_text_or_empty_batch(spark):
    def load_model():
        def predict_uppercase(texts):
            assert len(texts) and texts.notna().all()
            return (text.upper() or None for text in texts)

        return predict_uppercase

    assert predict_labels(spark, make_lazy_labeler(load_model), "a", None, "", "b") == [
        "A",
        None,
        None,
        "B",
    ]
    assert predict_labels(spark, make_lazy_labeler(load_model), None) == [None]


def test_label_count_mismatch_raises(spark):
    with pytest.raises(PythonException, match="0 labels for 1 texts"):
        predict_labels(spark, make_python_labeler(lambda texts: []), "a")


def test_rerun_labels_only_new_posts(spark, warehouse):
    posts = [
        post(1, "a", "first", "06-02"),
        post(2, "b", None, "06-02"),
        post(3, "c", "third", "06-02"),
    ]
    for count, label in ((2, "old"), (3, "new"), (3, "never")):
        labeler = make_python_labeler(lambda texts, label=label: [label] * len(texts))
        stored_labels = learning.label_new_posts(
            warehouse, make_input_table(spark, "posts", posts[:count]), labeler
        )
    assert rows_of(stored_labels) == [("a", "old"), ("b", None), ("c", "new")]


def test_custom_model_can_label_silver_stream(spark, warehouse):
    posts = make_input_table(spark, "posts", [post(1, "a", "rally", "06-02")])
    source = warehouse.append_table("landed", posts.schema)
    source.append(posts)
    pipeline = Refinery.for_posts(
        warehouse,
        KEYWORDS,
        LEXICON,
        make_python_labeler(lambda texts: ["mixed"] * len(texts)),
    )
    silver = pipeline.refine_records(source.read_stream()).silver.read()
    assert rows_of(silver.select("sentiment_score", "sentiment_label")) == [
        (1, "mixed")
    ]


def test_forecast_is_calibrated_and_comparable_to_sentiment_baseline(warehouse, sample):
    forecasts = learning.validate_forecast(warehouse, sample.fact, AUGUST)
    joined = forecasts.join(
        forecast.examples(sample.fact).drop("went_up"), ["symbol", "event_date"]
    )
    outcomes, probabilities, sentiments = zip(
        *rows_of(joined.select("went_up", "probability_up", "net")), strict=True
    )
    report = learning.reports(warehouse, f"forecast_before_{AUGUST}").latest()
    assert report["forecasts"] == len(outcomes) > 200
    assert report["area_under_roc"] == pytest.approx(
        area_under_roc(probabilities, outcomes)
    )
    assert report["area_under_roc"] > area_under_roc(sentiments, outcomes) - 0.05
    assert report["mean_squared_error"] < 0.25


def test_forecast_features_do_not_look_ahead(sample):
    def get_features_before_cutoff(fact):
        return rows_of(
            forecast.examples(fact).where(F.col("event_date") < AUGUST).drop("went_up")
        )

    is_future = F.col("event_date") >= AUGUST
    overrides = {
        name: F.when(is_future, 1000).otherwise(F.col(name))
        for name in ("positive_mentions", "total_mentions")
    }
    assert get_features_before_cutoff(
        sample.fact.withColumns(overrides)
    ) == get_features_before_cutoff(sample.fact)


def test_forecast_probability_is_half_for_single_class_training_data(
    spark, warehouse, awkward_dir
):
    rising_fact = Snapshot(spark, awkward_dir).fact.withColumn(
        "price_change_pct", F.lit(1.0)
    )
    assert set(
        rows_of(
            learning.validate_forecast(warehouse, rising_fact, AUGUST).select(
                "probability_up"
            )
        )
    ) == {(0.5,)}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_assets_are_assigned_to_nearest_centroid(spark, request, data):
    folder = request.getfixturevalue(data)
    result = learned.cluster_assets(spark, folder)
    assert_matches_sql(
        result.drop("cluster_name"), folder, equivalent_sql("asset_sensitivities")
    )
    rows = rows_of(result)
    names = (clusters.SENTIMENT_SENSITIVE, clusters.MARKET_DRIVEN)
    centroids = {
        name: np.mean([row[1:3] for row in rows if row[3] == name], axis=0)
        for name in names
    }
    assert all(
        row[3]
        == min(
            centroids, key=lambda name, row=row: math.dist(row[1:3], centroids[name])
        )
        for row in rows
    )
    assert np.subtract(*centroids[names[0]]) > np.subtract(*centroids[names[1]])


@pytest.mark.parametrize(
    ("points", "sizes"),
    [
        ([(0.5, 0.5)] * 3, [3]),
        ([(0.0, 0.0), (0.5, 0.5)], [1, 1]),
        ([(0, 0), (0.48, 0), *[(0.52, 0)] * 9, (1, 0)], [1, 11]),
    ],
    ids=["one point", "equal leaning", "a point changes sides"],
)
def test_cluster_sizes_in_edge_cases(spark, points, sizes):
    result = clusters.cluster_assets(
        create_literal_df(spark, points, "sentiment_corr double, market_corr double")
    )
    assert [
        size for _, size in rows_of(result.groupBy("cluster_name").count())
    ] == sizes
    assert rows_of(result.select("cluster_name"))[0] == (clusters.MARKET_DRIVEN,)


def test_recovers_known_topics_and_ignores_boilerplate_phrases(spark):
    rng = random.Random(5)
    topic_words = {
        "BTC": ["rig", "hashrate", "pool", "watt"],
        "ETH": ["staking", "validator", "yield", "lockup"],
        "SOL": ["wallet", "seed", "backup", "vault"],
        "XRP": ["court", "ruling", "lawyer", "filing"],
    }
    rows = [
        (
            symbol,
            day("06-04"),
            " ".join(
                [
                    symbol,
                    rng.choice(["smells like", "the hot take"]),
                    *rng.sample(words, 3),
                ]
            ),
        )
        for symbol, words in topic_words.items()
        for _ in range(150)
    ]
    rows.append(("BTC", day("06-04"), None))
    posts = create_literal_df(
        spark, rows, "symbol string, event_date_reddit date, text string"
    )
    unassigned, *shares = rows_of(topics.title_topics(posts, KEYWORDS, topics=4))
    assert unassigned == (
        "BTC",
        day("06-02"),
        topics.NO_TOPIC,
        None,
        1,
        pytest.approx(1 / 151),
    )
    assert {row[0]: set(row[3].split()) for row in shares} == {
        symbol: set(words) for symbol, words in topic_words.items()
    }
    assert [(row[1], row[4]) for row in shares] == [
        (day("06-02"), pytest.approx(150))
    ] * 4
    assert [row[5] for row in shares] == pytest.approx([150 / 151, 1, 1, 1])


def test_recovers_rare_topic_in_large_vocabulary(spark):
    rng = random.Random(7)
    topic_words = [
        [f"subject{subject}word{word}" for word in range(4)] for subject in range(3)
    ]
    titles = [
        rng.sample(words, 3)
        for words, count in zip(topic_words, (300, 300, 12), strict=True)
        for _ in range(count)
    ]
    titles += [[f"filler{number}"] for number in range(2000)] * 15
    assignments = topics.learn_topics(
        create_literal_df(spark, zip(titles), "words array<string>"), 3
    )
    assert rows_of(assignments.where("topic = 3").select("word")) == list(
        zip(topic_words[2])
    )


def test_long_tail_of_rare_words_does_not_displace_common_topics(spark):
    rng = random.Random(6)
    topic_words = [
        [f"subject{subject}word{word}" for word in range(4)] for subject in range(5)
    ]
    titles = [rng.sample(words, 3) for words in topic_words for _ in range(600)]
    titles += [
        [f"rare{pair}", f"odd{pair}"][::step] for pair in range(200) for step in (1, -1)
    ]
    assignments = topics.learn_topics(
        create_literal_df(spark, zip(titles), "words array<string>"), 5
    )
    topic_by_word = dict(rows_of(assignments.select("word", "topic")))
    assert sorted(
        topic
        for words in topic_words
        for topic in {topic_by_word[word] for word in words}
    ) == [1, 2, 3, 4, 5]


def test_dense_cooccurrence_vectors_are_split_across_partitions(spark, monkeypatch):
    topic_words = [
        [f"subject{subject}word{word}" for word in range(30)] for subject in range(3)
    ]
    titles = [
        [first, second]
        for words in topic_words
        for first in words
        for second in words
        if first != second
    ]
    titles += [["filler"]] * 2000
    captured, cut_lineage = [], topics.cut_lineage
    monkeypatch.setattr(topics, "_ENTRIES_PER_TASK", 2000, raising=False)
    monkeypatch.setattr(
        topics,
        "cut_lineage",
        lambda points: captured.append(cut_lineage(points)) or captured[0],
    )
    assignments = topics.learn_topics(
        create_literal_df(spark, zip(titles), "words array<string>"), 3
    )
    topic_by_word = dict(rows_of(assignments.select("word", "topic")))
    assert sorted(
        topic
        for words in topic_words
        for topic in {topic_by_word[word] for word in words}
    ) == [1, 2, 3]
    nonzero_counts = [
        sum(row.features.numNonzeros() for row in partition)
        for partition in captured[0].rdd.glom().collect()
    ]
    assert sum(nonzero_counts) > 20_000 and max(nonzero_counts) < 3000


def test_topic_shares_cover_all_posts_per_asset_and_week(spark, sample_dir, sample):
    shares = learned.title_topics(spark, sample_dir).toPandas()
    assert sorted(shares.topic.unique()) == [topics.NO_TOPIC, *range(1, 9)]
    assert np.allclose(shares.groupby(["symbol", "week_start"]).share.sum(), 1)
    assert shares.post_weight.sum() == pytest.approx(sample.bronze_posts.count())
