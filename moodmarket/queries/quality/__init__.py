"""Data quality rules, quarantine tables and feed health reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.analytics import collection, health
from moodmarket.feeds import FEEDS, POSTS, PRICES, Feed
from moodmarket.operators import quality
from moodmarket.operators.listings import union_feeds
from moodmarket.operators.refine import (
    project_posts,
    project_prices,
    tag_source,
    to_quarantine,
    to_raw,
)
from moodmarket.parallel import run_in_parallel
from moodmarket.plans.gate import validate_and_append
from moodmarket.plans.snapshot import Snapshot
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.warehouse import Warehouse


def quarantine_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return raw posts with null or blank text, a null channel or a null keyword, including duplicates."""
    return _publish_quarantine(Inputs(spark, data_dir), POSTS)


def quarantine_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return raw candles with a missing price, including duplicates."""
    return _publish_quarantine(Inputs(spark, data_dir), PRICES)


def quality_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each of the 18 rules in the raw, bronze and silver layers."""
    snapshot = Snapshot(spark, data_dir)
    return union_feeds(
        health.audit_layers(snapshot.records(POSTS), POSTS, project_posts),
        health.audit_layers(snapshot.records(PRICES), PRICES, project_prices),
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed's landed and raw records against the critical rules and report each load's outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def try_load(feed: Feed, source: str, df: DataFrame) -> DataFrame:
        table = warehouse.append_table(f"{source}_{feed.name}", df.schema)
        violated_rule = None
        try:
            validate_and_append(table, df, feed.silver_rules)
        except quality.RuleViolation as violation:
            violated_rule = violation.rule_name
        return table.read().agg(
            F.lit(feed.name).alias("feed"),
            F.lit(source).alias("source"),
            F.lit("failed" if violated_rule else "committed").alias("status"),
            F.count("*").alias("rows_stored"),
            F.lit(violated_rule).cast("string").alias("broken_rule"),
        )

    load_tasks = []
    for feed, project in ((POSTS, project_posts), (PRICES, project_prices)):
        landed_df = inputs.records(feed)
        load_tasks.append(
            partial(
                try_load, feed, "landed", project(tag_source(landed_df, feed.source))
            )
        )
        load_tasks.append(
            partial(try_load, feed, "raw", project(to_raw(landed_df, feed)))
        )
    return union_feeds(*run_in_parallel(spark, *load_tasks))


def landing_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, new, duplicate, late and quarantined rows per feed and landing run."""
    inputs = Inputs(spark, data_dir)
    return union_feeds(
        *[health.build_run_report(inputs.records(feed), feed) for feed in FEEDS]
    )


def implausible_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver candles with invalid prices or price spikes, which null checks do not catch."""
    return health.find_anomalous_candles(Snapshot(spark, data_dir).silver_prices)


def price_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where a symbol has no candles. These are missing from the fact table and need refetching."""
    return health.price_day_gaps(
        to_raw(Inputs(spark, data_dir).records(PRICES), PRICES)
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and candles for every day from the first record to the last, with zeros for days without data."""
    snapshot = Snapshot(spark, data_dir)
    return collection.compute_calendar_coverage(
        snapshot.bronze_posts, snapshot.silver_prices
    )


def unpriced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily mentions missing from the fact table because their symbol and day have no price, with the reason."""
    snapshot = Snapshot(spark, data_dir)
    return health.find_unpriced_sentiment(
        snapshot.daily_sentiment, snapshot.daily_prices, snapshot.cutoff
    )


def _publish_quarantine(inputs: Inputs, feed: Feed) -> DataFrame:
    quarantined_df = to_quarantine(
        to_raw(inputs.records(feed).drop("landed_at"), feed), feed
    )
    description = f"Raw {feed.name} that break a content rule, for investigation"
    return Warehouse.scratch(inputs.spark).publish(
        f"quarantine_{feed.name}", quarantined_df, description
    )
