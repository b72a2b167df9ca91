"""Ingestion metrics for collector runs: filtered rows, failed fetches and arrival delays."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.feeds import Feed
from moodmarket.functions.time import DAY, calendar_attributes, utc_date
from moodmarket.operators.listings import (
    POSTS_PER_CHANNEL,
    newest_per_channel,
    tag_keyword,
    union_feeds,
)
from moodmarket.operators.refine import deduplicate_by_arrival
from moodmarket.operators.responses import parse_responses
from moodmarket.sources.location import cut_lineage


def listing_funnel(
    posts: DataFrame, keywords: Iterable[str], limit: int = POSTS_PER_CHANNEL
) -> DataFrame:
    """Count normalized listing rows per run and channel that exceeded the limit, matched no asset, or landed."""
    group_keys = ["fetched_at", "subreddit"]
    tagged_posts = tag_keyword(
        newest_per_channel(posts, limit, per=["fetched_at"]), keywords
    )
    outcomes = tagged_posts.groupBy(*group_keys).agg(
        F.count_if(F.isnull("keyword")).alias("unmatched_rows"),
        F.count("keyword").alias("landed_rows"),
    )
    listing_counts = posts.groupBy(*group_keys).agg(
        F.count("*").alias("listed_rows"),
        F.greatest(F.count("*") - limit, F.lit(0)).alias("over_limit_rows"),
    )
    return listing_counts.join(outcomes, group_keys)


def find_failed_fetches(responses: DataFrame) -> DataFrame:
    """Return each run and `symbol` with a failed response, its `causes`, and whether any attempt `delivered`."""
    is_failure = F.col("outcome") != "ok"
    fetches = (
        parse_responses(responses)
        .groupBy("fetched_at", "symbol")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failure).alias("failures"),
            F.concat_ws(
                ", ", F.sort_array(F.collect_set(F.when(is_failure, F.col("outcome"))))
            ).alias("causes"),
            F.bool_or(~is_failure).alias("delivered"),
        )
    )
    return fetches.filter(F.col("failures") > 0)


def compute_arrival_delays(landed: DataFrame, feed: Feed) -> DataFrame:
    """Count records by whole days from event time to first arrival, with the cumulative share at each delay."""
    delay = (F.unix_micros("landed_at") - F.unix_micros(feed.time_field)) / (
        DAY // timedelta(microseconds=1)
    )
    counts = (
        deduplicate_by_arrival(landed, feed)
        .groupBy(F.lit(feed.name).alias("feed"), F.floor(delay).alias("delay_days"))
        .agg(F.count("*").alias("records"))
    )
    feed_window = Window.partitionBy("feed")
    running_total, total = (
        F.sum("records").over(window)
        for window in (feed_window.orderBy("delay_days"), feed_window)
    )
    return counts.withColumn("complete_share", running_total / total)


def compute_calendar_coverage(posts: DataFrame, candles: DataFrame) -> DataFrame:
    """Build a date spine spanning all records, with calendar attributes and zero-filled post and candle counts."""
    records = union_feeds(
        posts.select(
            F.col("event_date_reddit").alias("event_date"), F.lit(1).alias("posts")
        ),
        candles.select(
            utc_date("timestamp").alias("event_date"), F.lit(1).alias("candles")
        ),
    )
    count_exprs = [F.count(feed).alias(feed) for feed in ("posts", "candles")]
    daily_counts = cut_lineage(records.groupBy("event_date").agg(*count_exprs))
    # Split the range into year-long chunks so an outlier date cannot force a single task to generate every day.
    date_range = daily_counts.agg(
        F.min("event_date").alias("first"), F.max("event_date").alias("last")
    )
    years = date_range.select(
        F.explode(F.expr("sequence(first, last, INTERVAL 366 DAYS)")).alias("first"),
        "last",
    )
    days = F.sequence("first", F.least("last", F.date_add("first", 365)))
    years = years.repartition(posts.sparkSession.sparkContext.defaultParallelism)
    date_spine = years.select(F.explode(days).alias("event_date"))
    return (
        date_spine.join(daily_counts, "event_date", "left")
        .fillna(0)
        .withColumns(calendar_attributes("event_date"))
    )
