"""Streaming jobs that move a feed through the medallion layers.

    landing files or records -> raw -> bronze -> silver
                                 `--> quarantine

Each layer is a table loaded incrementally from the previous one. New raw rows are staged first, then released in
batches of whole runs, oldest first. This lets bronze commit incrementally through a backlog of any size while still
seeing the duplicates of each key in deduplication order.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from moodmarket.feeds import Feed
from moodmarket.operators.lines import parse_lines
from moodmarket.operators.refine import tag_source, to_quarantine
from moodmarket.sources.landing import read_landing_lines, format_run_name
from moodmarket.sources.schemas import SchemaHistory
from moodmarket.sources.tables import BACKLOG_BYTES, AppendTable
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.checked import (
    ValidatedTable,
    Transform,
    validated_append_job,
    counting_input,
)
from moodmarket.streaming.dedup import dedup_job
from moodmarket.streaming.job import StreamJob, foreach_batch_job


def stage_records(warehouse: Warehouse, feed: Feed, records: DataFrame) -> AppendTable:
    """Stage a stream's new typed records for the raw table, dropping any that fail a raw rule. Each batch is a run."""
    tagged_df = tag_source(records, feed.source)
    raw = ValidatedTable(
        warehouse, f"raw_{feed.name}", tagged_df.schema, feed.raw_rules
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _stage_batch(warehouse, feed, raw, batch_df, batch_id, f"{batch_id:09d}")

    foreach_batch_job(warehouse, raw.name, tagged_df, write_batch, raw.table).catch_up()
    return raw.table


def schema_history(warehouse: Warehouse, feed: Feed) -> SchemaHistory:
    """Return the persisted schema history of a feed's landing files."""
    declared_schema = StructType([*feed.record, *feed.hinted])
    return SchemaHistory(
        warehouse.folder("schemas", f"raw_{feed.name}"),
        declared_schema,
        feed.whole_number_type,
    )


def stage_landing(
    warehouse: Warehouse, feed: Feed, root: str, batch_bytes: int = BACKLOG_BYTES
) -> AppendTable:
    """Stage the records of unprocessed landing files and return the raw table with its evolved schema.

    Schema inference scans all new files before any is parsed, so a field is captured from its first occurrence,
    its type does not depend on `batch_bytes`, and old files are never reread. A line with a field that cannot be
    mapped to a column is parsed as usual and also copied in full to `overflow_<feed>`.
    """
    name = f"raw_{feed.name}"
    history = schema_history(warehouse, feed)
    new_lines = read_landing_lines(
        warehouse.spark, root, streaming=True, batch_bytes=batch_bytes
    )

    def get_raw_table(schema: StructType) -> ValidatedTable:
        fields = [
            StructField("landed_at", TimestampType()),
            *schema,
            StructField("record_source", StringType()),
        ]
        return ValidatedTable(warehouse, name, StructType(fields), feed.raw_rules)

    # Called from the first batch: ingestion has listed its files by then, so schema inference cannot miss any.
    @cache
    def resolve_schema() -> StructType:
        foreach_batch_job(
            warehouse, f"{name}_fields", new_lines, history.inspect, history.findings()
        ).catch_up()
        return history.settle()

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        schema = resolve_schema()
        if history.has_overflowed():
            overflow_df = history.overflowing(lines)
            overflow_table = warehouse.append_table(
                f"overflow_{feed.name}", overflow_df.schema
            )
            overflow_table.append_batch(overflow_df, batch_id)
            warehouse.register(f"overflow_{feed.name}", overflow_table)
        records = tag_source(parse_lines(lines, schema), feed.source)
        _stage_batch(
            warehouse,
            feed,
            get_raw_table(schema),
            records,
            batch_id,
            format_run_name("landed_at"),
        )

    foreach_batch_job(
        warehouse, name, new_lines, write_batch, get_raw_table(history.current()).table
    ).catch_up()
    return get_raw_table(history.current()).table


def ingest_landing(
    warehouse: Warehouse, feed: Feed, root: str, batch_bytes: int = BACKLOG_BYTES
) -> AppendTable:
    """Run `stage_landing` and release all new rows immediately, for a raw table with no downstream layers."""
    raw = stage_landing(warehouse, feed, root, batch_bytes)
    for _ in raw.release(batch_bytes):
        warehouse.register(f"raw_{feed.name}", raw)
    return raw


def erased_keys(warehouse: Warehouse, feed: Feed) -> AppendTable:
    """Return the tombstone table of erased keys, which are never re-ingested into raw."""
    return warehouse.append_table(
        f"erased_{feed.name}", StructType([feed.record[name] for name in feed.key])
    )


def landing_order(feed: Feed) -> list[str]:
    """Return the deduplication order for landed records: earliest run first, then the feed's tie-break columns."""
    return ["landed_at", *feed.tie_break]


def quarantine_job(warehouse: Warehouse, feed: Feed, raw: AppendTable) -> StreamJob:
    """Build a job that copies raw rows failing a bronze rule to quarantine, with all their columns."""
    name = f"quarantine_{feed.name}"
    table = warehouse.append_table(name, raw.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with counting_input(warehouse, name, batch_df, batch_id) as input_df:
            table.append_batch(to_quarantine(input_df, feed), batch_id)

    return foreach_batch_job(
        warehouse, name, raw.read_stream(BACKLOG_BYTES), write_batch, table
    )


def bronze_job(
    warehouse: Warehouse,
    feed: Feed,
    raw: AppendTable,
    order_by: Sequence[str],
    project: Transform,
) -> StreamJob:
    """Build a job that appends the first record per key to bronze, subject to the bronze rules.

    A record dropped by a rule is not replaced by a later duplicate.
    """
    input_df = raw.read_stream().select(
        *dict.fromkeys([*feed.record.names, "record_source", *order_by])
    )
    return dedup_job(
        warehouse,
        f"bronze_{feed.name}",
        input_df,
        feed.key,
        order_by,
        project,
        feed.bronze_rules,
    )


def silver_job(
    warehouse: Warehouse, feed: Feed, bronze: AppendTable, enrich: Transform
) -> StreamJob:
    """Build a job that appends enriched bronze rows to silver.

    A critical rule violation fails the run, and that batch is not written. Each file is sorted by time, so queries
    over a few days can skip most other data.
    """
    enriched = enrich(bronze.read_stream(BACKLOG_BYTES))
    return validated_append_job(
        warehouse,
        f"silver_{feed.name}",
        enriched,
        feed.silver_rules,
        sort_by=bronze.time_columns,
    )


def _stage_batch(
    warehouse: Warehouse,
    feed: Feed,
    raw: ValidatedTable,
    batch_df: DataFrame,
    batch_id: int,
    run_name: Column | str,
) -> None:
    tombstones = erased_keys(warehouse, feed)
    with counting_input(warehouse, raw.name, batch_df, batch_id) as records:
        if tombstones.location.exists():
            records = records.join(tombstones.read(), list(feed.key), "left_anti")
        raw.append(records, batch_id, held_as=run_name)
