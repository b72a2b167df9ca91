"""Streaming jobs that maintain a target table through append, upsert or custom `foreachBatch` sinks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodmarket.catalog import TABLE_DESCRIPTIONS
from moodmarket.operators.quality import naming_broken_rule
from moodmarket.sources.tables import AppendTable, DatedTable
from moodmarket.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains `table`. It is safe to rerun and always resumes from its checkpoint."""

    writer: DataStreamWriter
    table: AppendTable | DatedTable
    register: Callable[[], None]

    def catch_up(self) -> None:
        """Process all new input since the last run, then stop. Raise `RuleViolation` if a critical rule fails."""
        self.register()
        with naming_broken_rule():
            self.writer.trigger(availableNow=True).start().awaitTermination()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with the given trigger interval."""
        self.register()
        return self.writer.trigger(processingTime=every).start()


def append_job(warehouse: Warehouse, name: str, stream: DataFrame) -> StreamJob:
    """Build a job that appends a stream to a table with exactly-once semantics."""
    table = warehouse.append_table(name, stream.schema)
    return foreach_batch_job(warehouse, name, stream, table.append_batch, table)


def upsert_job(
    warehouse: Warehouse,
    name: str,
    agg_df: DataFrame,
    key_cols: Sequence[str],
    date_col: Column | str,
) -> StreamJob:
    """Build a job that keeps a table in sync with a streaming aggregate by upserting each batch's changed rows.

    Rows hold totals rather than increments, so writes are idempotent. There is no watermark: late records are
    always counted, and the state holds just one entry per aggregate row.
    """
    table = warehouse.dated_table(name, agg_df.schema, F.trunc(date_col, "month"))

    def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with cached(updates_df):
            table.upsert(updates_df, key_cols)

    return foreach_batch_job(warehouse, name, agg_df, write_batch, table)


def foreach_batch_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: AppendTable | DatedTable,
    output_mode: str = "update",
) -> StreamJob:
    """Build a job that passes each micro-batch and its ID to `write_batch`, which must be idempotent.

    If `name` is in `TABLE_DESCRIPTIONS`, the table is registered in the catalog and refreshed after every batch.
    """

    def register() -> None:
        if name in TABLE_DESCRIPTIONS:
            warehouse.register(name, table)

    def write_and_register(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        register()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_and_register)
    return StreamJob(
        writer.option("checkpointLocation", warehouse.folder("checkpoints", name).path),
        table,
        register,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
