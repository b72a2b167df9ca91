"""Queries over JSON landing areas: malformed lines, schema inference and evolution, and incremental ingestion.

The queries that read files first restore their landing area from the archived lines in `post_lines` or `candle_lines`.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.feeds import FEEDS, POSTS, PRICES, Feed
from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.lines import infer_types, find_type_mismatches, rejected_lines
from moodmarket.operators.listings import union_feeds
from moodmarket.parallel import run_in_parallel
from moodmarket.plans.refine import Refinery
from moodmarket.queries.periods import AUGUST, JULY, JUNE
from moodmarket.sources import landing
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.replay import LandingReplay, bucket_number
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.job import append_job
from moodmarket.streaming.layers import ingest_landing, schema_history

TYPE_HINTS = {
    POSTS.name: {"post_id": "string", "created_utc": "timestamp"},
    PRICES.name: {"timestamp": "timestamp"},
}


def read_post_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the post landing area with the declared schema, dropping malformed lines."""
    root = LandingReplay(Inputs(spark, data_dir).lines(POSTS)).restore()
    return landing.read_landing(spark, root, POSTS.record)


def read_candle_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price landing area into a table with the declared schema, and return that table."""
    root = LandingReplay(Inputs(spark, data_dir).lines(PRICES)).restore()
    stream_df = landing.read_landing(spark, root, PRICES.record, streaming=True)
    job = append_job(Warehouse.scratch(spark), "landed_prices", stream_df)
    job.catch_up()
    return job.table.read()


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field in both landing areas from all their lines. `TYPE_HINTS` takes precedence."""

    def infer_field_types(feed: Feed) -> DataFrame:
        lines_df = landing.read_landing_lines(
            spark, LandingReplay(Inputs(spark, data_dir).lines(feed)).restore()
        )
        return infer_types(lines_df, TYPE_HINTS[feed.name]).select(
            F.lit(feed.name).alias("feed"), "*"
        )

    return union_feeds(
        *run_in_parallel(spark, *[partial(infer_field_types, feed) for feed in FEEDS])
    )


def evolve_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw posts after three ingestion runs with schema drift: new fields and a changed field type."""
    replay = LandingReplay(Inputs(spark, data_dir).lines(POSTS))
    warehouse = Warehouse.scratch(spark)
    for end in (JULY, AUGUST, None):
        raw_table = ingest_landing(warehouse, POSTS, replay.restore(before=end))
    new_columns = _cast_evolved_fields(
        raw_table.read(), {"upvotes": "bigint", "flair": "string", "pinned": "boolean"}
    )
    return raw_table.read().select(*POSTS.record.names, *new_columns, "record_source")


def evolve_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and quarantined candles, tagged by `layer`, after three runs with fields added between them."""
    replay = LandingReplay(Inputs(spark, data_dir).lines(PRICES))
    refinery = Refinery.for_prices(Warehouse.scratch(spark))
    for end in (JULY, AUGUST, None):
        tables = refinery.refine_landing(replay.restore(before=end))
    combined_df = union_feeds(
        tables.raw.read().withColumn("layer", F.lit("raw")),
        tables.quarantine.read().withColumn("layer", F.lit("quarantine")),
    )
    new_columns = _cast_evolved_fields(
        combined_df, {"volume": "double", "venue": "string"}
    )
    return combined_df.select(
        "layer", *PRICES.record.names, *new_columns, "record_source"
    )


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw table growth over four ingestion runs: June, later files, no new files, and a pre-June backfill."""
    warehouse = Warehouse.scratch(spark)

    def run_ingestion_passes(feed: Feed) -> list[tuple]:
        replay = LandingReplay(Inputs(spark, data_dir).lines(feed))
        stats = []
        previous_total = 0
        for pass_number, (since, until) in enumerate(
            [(JUNE, JULY), (JULY, None), (JULY, None), (None, JUNE)], start=1
        ):
            raw_df = ingest_landing(
                warehouse, feed, replay.restore(since, until)
            ).read()
            total, latest_event = raw_df.agg(
                F.count("*"), F.unix_micros(F.max(feed.time_field))
            ).first()
            stats.append(
                (feed.name, pass_number, total - previous_total, total, latest_event)
            )
            previous_total = total
        return stats

    post_stats, price_stats = run_in_parallel(
        spark, *[partial(run_ingestion_passes, feed) for feed in FEEDS]
    )
    schema = "feed string, pass_number int, rows_added bigint, rows_total bigint, latest_event bigint"
    return create_literal_df(spark, post_stats + price_stats, schema).withColumn(
        "latest_event", F.timestamp_micros("latest_event")
    )


def rejected_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the lines rejected before the raw layer, each with its reason, to avoid silent data loss."""
    inputs = Inputs(spark, data_dir)
    rejected_dfs = [
        rejected_lines(inputs.lines(feed), feed).withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    ]
    report_df = union_feeds(*rejected_dfs).select(
        "feed", "line_id", "landed_at", "reason", "line"
    )
    return Warehouse.scratch(spark).publish(
        "rejected_lines", report_df, "Landing lines that yield no raw row, and why"
    )


def misfit_landing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values stored as null in the raw layer because they do not match the type inferred by monthly ingestion."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def find_feed_mismatches(feed: Feed) -> DataFrame:
        lines_df = inputs.lines(feed)
        history = schema_history(warehouse, feed)
        for month in (1, 2, 3):
            history.evolve(
                lines_df.filter(bucket_number("landed_at", [JULY, AUGUST]) == month)
            )
        return find_type_mismatches(lines_df, history.current()).select(
            F.lit(feed.name).alias("feed"), "*"
        )

    return union_feeds(
        *run_in_parallel(
            spark, *[partial(find_feed_mismatches, feed) for feed in FEEDS]
        )
    )


def _cast_evolved_fields(
    raw_df: DataFrame, field_types: Mapping[str, str]
) -> list[Column]:
    """Cast fields added by schema evolution to the given types. Missing fields and incompatible values become null."""

    def cast_field(name: str, data_type: str) -> Column:
        if name not in raw_df.columns:
            return F.lit(None).cast(data_type)
        # Validate the string form, since a direct cast would turn 2.5 into 2, and 1 or 'yes' into true.
        string_value = F.col(name).cast("string")
        if data_type == "boolean":
            return F.when(string_value.isin("true", "false"), string_value == "true")
        if data_type == "bigint":
            return F.when(
                string_value.try_cast("double") % 1 == 0,
                F.col(name).try_cast(data_type),
            )
        return string_value.try_cast(data_type)

    return [
        cast_field(name, data_type).alias(name)
        for name, data_type in field_types.items()
    ]
