"""Extract topics from post titles by clustering word co-occurrence vectors.

Titles are too short for document-level models that assume a mixture of topics. Instead, all titles are aggregated
into one co-occurrence table and k-means runs on that table alone, so the number of passes over the posts is
independent of the iteration count. Rare words are not pruned: the vocabulary stays in a DataFrame, and every word
in the co-occurrence table is clustered with its own weight.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.literals import create_literal_df
from moodmarket.functions.text import extract_content_words
from moodmarket.functions.time import week_start
from moodmarket.operators.ranking import top_per_group
from moodmarket.parallel import run_in_parallel
from moodmarket.sources.location import cut_lineage, materialize_to_parquet

NO_TOPIC = 0

# Size of each word's hashed co-occurrence vector, and the number of quantization levels per feature.
_NUM_FEATURES = 1 << 14
_LEVELS = 16
# Average number of k-means points per word.
_POINTS_PER_WORD = 8
_POINTS_PER_TASK = 1_000_000
# Each sparse vector entry takes 12 bytes.
_ENTRIES_PER_TASK = 3_000_000


def title_topics(
    posts: DataFrame, ignored: Iterable[str], topics: int = 8, num_top_words: int = 8
) -> DataFrame:
    """Return `top_words`, `post_weight` and `share` of posts per symbol, week and `topic`.

    Each post has a weight of 1, split evenly across its words that have a topic. Posts with no such words are
    assigned to `NO_TOPIC`, which has no top words. Topics are numbered from 1, most discussed first. English
    stop words and the words in `ignored` are excluded.
    """
    stop_words = [*ignored, *StopWordsRemover.loadDefaultStopWords("english")]
    week = week_start("event_date_reddit").alias("week_start")
    words = extract_content_words("text", stop_words).alias("words")
    titles = materialize_to_parquet(
        posts.select(
            F.monotonically_increasing_id().alias("post"), "symbol", week, words
        )
    )
    word_topics = learn_topics(titles, topics)

    top_words = top_per_group(
        word_topics, ["topic"], [F.desc("strength"), F.asc("word")], num_top_words
    )
    topic_names = top_words.groupBy("topic").agg(
        F.concat_ws(
            " ", F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
        ).alias("top_words")
    )
    weights = (
        titles.withColumn("word", F.explode_outer("words"))
        .join(word_topics, "word", "left")
        .groupBy("post", "symbol", "week_start")
        .agg(F.collect_list("topic").alias("topics"))
        .withColumn("topic", F.explode_outer("topics"))
        .groupBy(
            "symbol", "week_start", F.coalesce("topic", F.lit(NO_TOPIC)).alias("topic")
        )
        .agg(F.sum(1 / F.greatest(F.size("topics"), F.lit(1))).alias("post_weight"))
    )
    share = F.col("post_weight") / F.sum("post_weight").over(
        Window.partitionBy("symbol", "week_start")
    )
    shares = weights.withColumn("share", share).join(topic_names, "topic", "left")
    return shares.select(
        "symbol", "week_start", "topic", "top_words", "post_weight", "share"
    )


def learn_topics(titles: DataFrame, topics: int, num_runs: int = 4) -> DataFrame:
    """Return the `topic` and `strength` of each co-occurring title word, using the lowest-cost k-means run.

    k-means initialization ignores weights and would waste centroids on the long tail of rare words. To compensate,
    each word is replicated in proportion to its strength, which is split evenly across the copies.
    """
    word_features = materialize_to_parquet(
        _build_word_features(_count_cooccurrences(titles))
    )
    num_words, mean_strength = word_features.agg(
        F.count("*"), F.avg("strength")
    ).first()
    if not num_words:
        return create_literal_df(
            titles.sparkSession, [], "word string, topic int, strength bigint"
        )
    num_copies = F.ceil(_POINTS_PER_WORD * F.col("strength") / mean_strength)
    points = word_features.select(
        "*", F.explode(F.sequence(F.lit(1), num_copies)).alias("copy")
    )
    # High-strength words have the most copies and the densest vectors, so row count alone can understate data size.
    num_entries = word_features.agg(F.sum(num_copies * F.col("entries"))).first()[0]
    num_partitions = max(
        4 + _POINTS_PER_WORD * num_words // _POINTS_PER_TASK,
        1 + num_entries // _ENTRIES_PER_TASK,
    )
    # k-means samples initial centroids per partition, so fixed partitioning and ordering make it reproducible.
    points = points.repartition(num_partitions, "word", "copy")
    points = cut_lineage(
        points.sortWithinPartitions("word").withColumn(
            "weight", F.col("strength") / num_copies
        )
    )
    estimators = [
        KMeans(k=topics, seed=seed, distanceMeasure="cosine", weightCol="weight")
        for seed in range(num_runs)
    ]
    models = run_in_parallel(
        titles.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        word_features
    )
    cluster_sizes = clustered.groupBy("prediction").agg(F.sum("strength").alias("size"))
    ranked_clusters = [
        row.prediction
        for row in cluster_sizes.orderBy(F.desc("size"), "prediction").take(topics)
    ]
    topic_id = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int")
    return materialize_to_parquet(
        clustered.select("word", topic_id.alias("topic"), "strength")
    )


def _count_cooccurrences(
    titles: DataFrame, window_size: int = 3, min_lift: float = 2
) -> DataFrame:
    """Count co-occurrences of `word` and `neighbor` within `window_size` words, using the less frequent word order.

    Topically related words appear in either order, while fixed phrases such as 'smells like' appear in only one
    and are therefore excluded. Pairs that occur less than `min_lift` times as often as expected by chance are
    also excluded.
    """
    tokens = titles.select(
        "words", F.posexplode_outer("words").alias("place", "earlier")
    )
    earlier, later = F.col("earlier"), F.col("later")
    pairs = (
        tokens.select(
            earlier,
            F.explode(F.slice("words", F.col("place") + 2, window_size)).alias("later"),
        )
        .groupBy(
            F.least(earlier, later).alias("a"), F.greatest(earlier, later).alias("b")
        )
        .agg(
            F.least(F.count_if(earlier < later), F.count_if(earlier > later)).alias(
                "weight"
            )
        )
        .filter(F.col("weight") > 0)
    )
    word_counts = materialize_to_parquet(tokens.groupBy("earlier").count())
    expected_count = F.col("count_a") / max(titles.count(), 1) * F.col("count_b") / 2
    pairs_with_counts = pairs.join(word_counts.toDF("a", "count_a"), "a").join(
        word_counts.toDF("b", "count_b"), "b"
    )
    high_lift_pairs = pairs_with_counts.filter(
        F.col("weight") >= min_lift * expected_count
    )
    return high_lift_pairs.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("word", "neighbor"), "weight"
    )


def _build_word_features(cooccurrences: DataFrame) -> DataFrame:
    """Hash each word's co-occurrences into sparse `features`, square-root scaled so no single neighbor dominates.

    Each word is added as its own neighbor at maximum weight. Otherwise, words in the same topic would differ
    because each lacks its own feature. `entries` is an upper bound on the number of nonzero features.
    """
    neighbor_hash, word_hash = (
        F.pmod(F.xxhash64(name), F.lit(_NUM_FEATURES)) for name in ("neighbor", "word")
    )
    words = (
        cooccurrences.groupBy("word", neighbor_hash.alias("feature"))
        .agg(F.sum("weight").alias("weight"))
        .groupBy("word")
        .agg(
            F.collect_list(F.struct("feature", "weight")).alias("company"),
            F.max("weight").alias("most"),
            F.sum("weight").alias("strength"),
        )
    )

    def repeat_by_weight(entry: Column) -> Column:
        return F.array_repeat(
            entry.feature,
            F.ceil(_LEVELS * F.sqrt(entry.weight / F.col("most"))).cast("int"),
        )

    context_terms = F.concat(
        F.array_repeat(word_hash, _LEVELS),
        F.flatten(F.transform("company", repeat_by_weight)),
    )
    terms = words.select(
        "word",
        "strength",
        (F.size("company") + 1).alias("entries"),
        context_terms.alias("terms"),
    )
    return (
        HashingTF(inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES)
        .transform(terms)
        .drop("terms")
    )
