"""Materialized views maintained incrementally from the deduplicated post and candle streams.

Each view is a stateful aggregation, so the cost of a batch depends on its own size, not on the amount of history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.functions.sentiment import label_counts, mention_counts, net_mentions
from moodmarket.functions.time import utc_date
from moodmarket.operators import gold
from moodmarket.operators.quality import Rule, audit_rules
from moodmarket.operators.refine import filter_known_symbols
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.job import StreamJob, upsert_job


def live_fact_job(
    warehouse: Warehouse, posts: DataFrame, candles: DataFrame, cutoff: date | None
) -> StreamJob:
    """Build a job that maintains `live_fact` from both silver streams, either of which may lag by any amount.

    The streams are unioned rather than joined. One aggregation computes both sentiment and prices per symbol and
    day, and a day is published once its first candle arrives.
    """
    mentions = posts.select(
        "symbol", F.col("event_date_reddit").alias("event_date"), "sentiment_label"
    )
    prices = candles.select(
        "symbol",
        utc_date("timestamp").alias("event_date"),
        "timestamp",
        "open",
        "close",
    )
    is_candle = F.isnotnull("timestamp")
    daily_df = (
        gold.filter_after_date(
            mentions.unionByName(prices, allowMissingColumns=True), cutoff
        )
        .groupBy(*gold.DAY_KEY)
        .agg(
            *label_counts(),
            F.count_if(~is_candle).alias("total_mentions"),
            *gold.open_close_aggregates(),
            F.bool_or(is_candle).alias("priced"),
        )
    )
    fact_df = gold.to_fact(gold.with_price_change(daily_df.filter("priced")))
    return upsert_job(warehouse, "live_fact", fact_df, gold.DAY_KEY, "event_date")


def sliding_mentions_job(
    warehouse: Warehouse,
    posts: DataFrame,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamJob:
    """Build a job that maintains `sliding_mentions`: total and net mentions per asset over sliding windows."""
    counts = (
        filter_known_symbols(posts)
        .groupBy("symbol", F.window("created_ts", length, slide))
        .agg(*mention_counts())
    )
    windows = counts.select(
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "total_mentions",
        net_mentions().alias("net_mentions"),
    )
    return upsert_job(
        warehouse,
        "sliding_mentions",
        windows,
        ["symbol", "window_start"],
        utc_date("window_start"),
    )


def run_metrics_job(
    warehouse: Warehouse, stream: DataFrame, rules: Sequence[Rule]
) -> StreamJob:
    """Build a job that maintains `run_metrics`: pass and fail counts per rule and landing run."""
    metrics = audit_rules(stream, rules, by=["landed_at"]).drop("action")
    return upsert_job(
        warehouse,
        "run_metrics",
        metrics,
        ["landed_at", "rule_name"],
        utc_date("landed_at"),
    )
