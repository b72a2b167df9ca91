"""Check that physical plans have the properties needed to scale to large inputs."""

import re

import pytest

from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries import all_queries

# The JVM does not JIT-compile methods above this size, so they run many times slower.
MAX_JIT_METHOD_BYTES = 8000

LAZY_QUERIES = [
    "alignment_by_symbol",
    "asset_mentions",
    "asset_return_correlation",
    "channel_alignment",
    "filter_keywords",
    "intraday_alignment",
    "keyword_cooccurrence",
    "lead_lag_correlation",
    "lexicon_term_hits",
    "listing_funnel",
    "post_forward_return",
    "running_open_close",
    "score_whole_words",
    "slice_fact",
    "surge_event_study",
    "tag_whole_words",
    "technical_indicators",
    "word_cloud",
]


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that captures explain output. Disable AQE, which hides generated code until the query runs."""

    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield explain
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.fixture
def data(spark, sample_dir):
    return Snapshot(spark, sample_dir)


def columns_read(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_cross_joins_python_udfs_and_oversized_methods(
    spark, sample_dir, plan_of, name
):
    result = all_queries()[name](spark, sample_dir)
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas", plan_of(result))
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result, "codegen")))
        )
        < MAX_JIT_METHOD_BYTES
    )


def test_fact_scans_each_feed_once_with_column_pruning_and_predicate_pushdown(
    data, plan_of
):
    plan = plan_of(data.fact)
    assert columns_read(plan) == [
        {"arrival_id", "symbol", "timestamp", "open", "close"},
        {"arrival_id", "post_id", "text", "created_utc", "keyword"},
    ]
    assert "GreaterThanOrEqual(timestamp" in plan and "IsNotNull(post_id)" in plan


def test_daily_tables_shuffle_once_to_deduplicate_and_once_to_aggregate(data, plan_of):
    prices_plan = plan_of(data.daily_prices)
    sentiment_plan = plan_of(data.daily_sentiment)
    assert count_shuffles(prices_plan) == count_shuffles(sentiment_plan) == 2
    assert (
        "partial_min_by" in prices_plan
        and "partial_min_by" in sentiment_plan
        and "partial_count" in sentiment_plan
    )
    assert not re.search(r"Sort|Window|min_by\(text", prices_plan + sentiment_plan)


def test_audit_scans_each_feed_once_without_shuffling_titles(
    spark, sample_dir, plan_of
):
    plan = plan_of(all_queries()["quality_rule_audit"](spark, sample_dir))
    assert len(columns_read(plan)) == 2 and not re.search(r"Sort|min_by\(text", plan)


def test_title_is_lowercased_once_for_all_terms(data, plan_of):
    assert (
        plan_of(data.mentions.select("sentiment_label"), "codegen").count("Lower.exec")
        == 1
    )
    assert (
        plan_of(data.silver_posts.select("sentiment_label"), "codegen").count(
            "Lower.exec"
        )
        == 1
    )


def test_per_channel_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 500, Partial" in plan_of(
        all_queries()["newest_posts_per_channel"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("filter_keywords", "THEN polkadot"),
        ("decode_ohlc", "from_json"),
        ("read_post_landing", "from_json"),
        ("asset_mentions", "regexp_extract_all"),
        ("word_cloud", "regexp_extract_all"),
        ("trending_words", "regexp_extract_all"),
        ("keyword_cooccurrence", "regexp_extract_all"),
    ],
)
def test_costly_expressions_are_evaluated_once(
    spark, sample_dir, plan_of, name, costly
):
    assert plan_of(all_queries()[name](spark, sample_dir)).count(costly) == 1
