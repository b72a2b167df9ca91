"""Detect mention bursts by incrementally sessionizing posts, which may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.time import shift_timestamp, time_bucket_index, utc_date
from moodmarket.operators.refine import filter_known_symbols
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.job import StreamJob, foreach_batch_job, cached


def mention_bursts_job(
    warehouse: Warehouse,
    posts: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    min_posts: int = 3,
) -> StreamJob:
    """Maintain `mention_bursts`: per-asset sessions of at least `min_posts` posts, each within `gap` of the next.

    Smaller sessions may still grow, so all sessions are stored in `mention_stretches`, partitioned by end month. A
    batch can only affect sessions ending after its earliest post minus `gap`, so earlier partitions are not read.
    """
    posts = filter_known_symbols(posts).select("symbol", "created_ts")
    schema = build_partial_sessions(posts, gap).schema
    month = F.trunc(utc_date("last_ts"), "month")
    sessions = warehouse.dated_table("mention_stretches", schema, month)
    bursts = warehouse.dated_table("mention_bursts", schema, month)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(build_partial_sessions(batch, gap)) as new_sessions:
            time_bounds = F.explode(
                F.array(shift_timestamp("first_ts", -gap), "last_ts")
            )
            months = sessions.partitions_of(
                new_sessions.withColumn("last_ts", time_bounds)
            )
            if not months:
                return
            months |= {
                partition
                for partition in sessions.stored_partitions()
                if partition > min(months)
            }
            sessions.revise(
                months,
                lambda existing_df: merge_sessions(
                    existing_df.union(new_sessions), gap
                ),
                batch_id,
            )
        bursts.replace(
            sessions.read(months).filter(F.col("post_count") >= min_posts), months
        )

    return foreach_batch_job(warehouse, "mention_bursts", posts, write_batch, bursts)


def build_partial_sessions(posts: DataFrame, gap: timedelta) -> DataFrame:
    """Compute the first timestamp, last timestamp and post count per symbol and time bucket of width `gap`.

    Posts in a bucket always share a session, so only one row per bucket needs sorting, regardless of post volume.
    """
    buckets = posts.groupBy(
        "symbol", time_bucket_index("created_ts", gap).alias("slot")
    ).agg(
        F.min("created_ts").alias("first_ts"),
        F.max("created_ts").alias("last_ts"),
        F.count("*").alias("post_count"),
    )
    return buckets.drop("slot")


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each symbol's sessions that overlap or are at most `gap` apart."""
    window = Window.partitionBy("symbol").orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", F.col("first_ts") > shift_timestamp(max_previous_end, gap)
        )
        .withColumn("pauses", F.count_if("after_pause").over(window))
        .groupBy("symbol", "pauses")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("post_count").alias("post_count"),
        )
        .drop("pauses")
    )
