"""An as-of join of the post stream to the candle stream."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.analytics.returns import price_at_post
from moodmarket.functions.time import (
    DAY,
    HOUR,
    shift_timestamp,
    time_bucket_index,
    utc_date,
)
from moodmarket.operators.bounded import collect_bounded
from moodmarket.parallel import run_in_parallel
from moodmarket.sources.exchange import finish_exchange
from moodmarket.sources.location import materialize_to_parquet
from moodmarket.sources.tables import MAX_PARTITIONS
from moodmarket.sources.updates import update_rows, with_source_file
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.job import StreamJob, foreach_batch_job


def prices_at_posts_job(
    warehouse: Warehouse,
    posts: DataFrame,
    candles: DataFrame,
    max_age: timedelta = timedelta(hours=4),
) -> StreamJob:
    """Build a job that maintains `prices_at_posts`: each post with its symbol's latest open price at posting time.

    Both input streams must be deduplicated. A candle may arrive any time after the posts it matches, so a
    stream-stream join would need unbounded state for both feeds. Instead, opens and matches are stored in tables
    partitioned by day. New posts are joined and appended. A new candle is joined only to existing posts with the same
    symbol in the hours it covers, and only files in which a post matches a later candle are rewritten. Replaying a
    batch is idempotent.
    """
    post_events = posts.select("post_id", "symbol", "created_ts")
    opens = candles.filter(F.isnotnull("open")).select("symbol", "timestamp", "open")
    opens_table = warehouse.dated_table("opens", opens.schema, utc_date("timestamp"))
    schema = price_at_post(post_events, opens, max_age).schema
    target = warehouse.dated_table("prices_at_posts", schema, utc_date("created_ts"))

    def expand_dates(dates: set[date], direction: int) -> set[date]:
        return {
            day + direction * offset * DAY
            for day in dates
            for offset in range(max_age.days + 2)
        }

    def update_existing_matches(new_opens: DataFrame, dates: set[date]) -> None:
        finish_exchange(target.location)
        if affected_dates := expand_dates(dates, 1) & target.stored_partitions():
            existing = with_source_file(target.read(affected_dates)).withColumnRenamed(
                "candle_ts", "matched_ts"
            )
            candidates = _filter_overlapping_hours(
                existing.drop("price"),
                "created_ts",
                new_opens,
                F.col("timestamp"),
                max_age,
            )
            is_later = F.coalesce(
                F.col("candle_ts") > F.col("matched_ts"), F.isnotnull("candle_ts")
            )
            update_rows(
                target,
                materialize_to_parquet(
                    price_at_post(candidates, new_opens, max_age).filter(is_later)
                ),
                ["post_id"],
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_post = F.isnotnull("post_id")
        load_id = f"batch-{batch_id:09d}"
        new_posts = batch_df.filter(is_post).select(post_events.columns)
        new_opens = batch_df.filter(~is_post).select(opens.columns)
        partitions_df = batch_df.select(
            is_post, F.when(is_post, target.partition).otherwise(opens_table.partition)
        )
        partitions = collect_bounded(
            partitions_df.distinct(), 2 * MAX_PARTITIONS, "dates"
        )
        run_in_parallel(
            warehouse.spark,
            lambda: opens_table.append(new_opens, load_id),
            lambda: update_existing_matches(
                new_opens, {day for is_post_date, day in partitions if not is_post_date}
            ),
        )
        if post_dates := {day for is_post_date, day in partitions if is_post_date}:
            candidates = opens_table.read(expand_dates(post_dates, -1))
            candidates = _filter_overlapping_hours(
                candidates,
                "timestamp",
                new_posts,
                shift_timestamp("created_ts", -max_age),
                max_age,
            )
            target.append(
                price_at_post(new_posts, candidates, max_age),
                load_id,
                together=["symbol"],
            )

    stream = post_events.unionByName(opens, allowMissingColumns=True)
    return foreach_batch_job(warehouse, "prices_at_posts", stream, write_batch, target)


def _filter_overlapping_hours(
    df: DataFrame, ts_col: str, other_df: DataFrame, start: Column, length: timedelta
) -> DataFrame:
    """Keep rows whose `ts_col` is in an hourly bucket that overlaps an interval of the same symbol in `other_df`."""
    intervals = other_df.select(
        "symbol", time_bucket_index(start, HOUR).alias("first")
    ).distinct()
    hours = intervals.withColumn(
        "hour",
        F.explode(F.sequence("first", F.col("first") + math.ceil(length / HOUR))),
    )
    return (
        df.withColumn("hour", time_bucket_index(ts_col, HOUR))
        .join(hours, ["symbol", "hour"], "left_semi")
        .drop("hour")
    )
