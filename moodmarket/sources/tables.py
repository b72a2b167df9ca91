"""Append-only and date-partitioned Parquet tables."""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.bounded import collect_bounded
from moodmarket.operators.dedup import keep_last
from moodmarket.session import stream_session
from moodmarket.sources.exchange import finish_exchange
from moodmarket.sources.location import Location, JsonStateLog

BACKLOG_BYTES = 1 << 40
MAX_PARTITIONS = 100_000
PARTITION_COLUMN = "partition_date"
# A repair rewrites each file in a single task, so writers roll over to a new file after this many rows.
ROWS_PER_FILE = 2_000_000

_PARTITION_RANGE = ("1900-01-01", "2100-01-01")
# Spark readers ignore folders whose names begin with a dot.
_STAGED_MARKER = ".run"


def overwrite_partitions(
    df: DataFrame,
    folder: Location,
    column: str,
    expected: Collection,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Dynamically overwrite the `column=value` partitions present in `df`, in a single job.

    Partitions in `expected` that receive no rows are emptied. Nothing is overwritten until all tasks have succeeded.
    """
    observation = Observation()
    writer = df.observe(
        observation, F.collect_set(column).alias("partitions")
    ).write.partitionBy(column)
    writer.save(
        folder.path,
        file_format,
        mode="overwrite",
        partitionOverwriteMode="dynamic",
        **options,
    )
    for value in set(expected).difference(observation.get["partitions"]):
        partition_folder = folder / f"{column}={value}"
        partition_folder.make_folder()
        if partition_folder.children():
            empty_df = create_literal_df(folder.spark, [], df.drop(column).schema)
            empty_df.write.save(
                partition_folder.path, file_format, mode="overwrite", **options
            )


@dataclass(frozen=True, eq=False)
class Table:
    """A table stored as Parquet files in a folder."""

    location: Location
    schema: StructType

    @property
    def time_columns(self) -> list[str]:
        """The timestamp column names. Sorting files by them enables data skipping for time filters."""
        return [
            field.name
            for field in self.schema
            if isinstance(field.dataType, TimestampType)
        ]


@dataclass(frozen=True)
class AppendTable(Table):
    """An append-only table, usable as a streaming source. Columns missing from older files are read as null."""

    def read(self) -> DataFrame:
        """Read all rows stored so far."""
        spark = self.location.spark
        if not self.location.exists():
            return create_literal_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            self.location.path, recursiveFileLookup=True
        )

    def read_stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the table with `read_file_stream`. Each consumer tracks its progress in its own checkpoint."""
        self.location.make_folder()
        finish_exchange(self.location)
        return read_file_stream(self.location, "parquet", self.schema, batch_bytes)

    def append(self, df: DataFrame) -> None:
        """Append the rows as the next batch. Use only for tables that no stream writes to."""
        self.append_batch(df, len(self.location.children()))

    def append_batch(
        self, df: DataFrame, batch_id: int, held_as: Column | str | None = None
    ) -> None:
        """Append a batch atomically. The write is idempotent for a given `batch_id`.

        If `held_as` is set, to a run name for the batch or a per-row run expression, the rows are staged and become
        visible only after `release`.
        """
        batch_folder = self.location / f"batch-{batch_id:09d}"
        if batch_folder.exists():
            # A replayed batch must still be evaluated, so that the stream commits its state and counts its rows.
            df.write.format("noop").mode("append").save()
            return
        temp_folder = self.location / f".draft-{uuid.uuid4().hex}"
        if isinstance(held_as, Column):
            _create_writer(df.withColumn(_STAGED_MARKER, held_as)).parquet(
                temp_folder.path, partitionBy=_STAGED_MARKER
            )
        else:
            _create_writer(df).parquet(
                (
                    temp_folder / f"{_STAGED_MARKER}={held_as}"
                    if held_as
                    else temp_folder
                ).path
            )
        temp_folder.move_to(batch_folder)

    def release(self, step_bytes: int = BACKLOG_BYTES) -> Iterator[None]:
        """Publish the staged runs in name order, yielding after each step of about `step_bytes`.

        A run is never split across steps, even if it spans batches. Yields at least once, even if nothing is staged.
        """
        folders = self.location.matching(f"batch-*/{_STAGED_MARKER}=*")
        published_bytes = 0
        staged_parts = sorted(
            folder.path.rsplit(f"/{_STAGED_MARKER}=", 1)[::-1] for folder in folders
        )
        for run, parts in groupby(staged_parts, key=lambda part: part[0]):
            if published_bytes >= step_bytes:
                yield
                published_bytes = 0
            for batch_folder in (
                Location(self.location.spark, path) for _, path in parts
            ):
                (batch_folder / f"{_STAGED_MARKER}={run}").move_to(
                    batch_folder / f"run-{run}"
                )
                published_bytes += (batch_folder / f"run-{run}").size()
        yield


def read_file_stream(
    folder: Location,
    file_format: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream all files under a folder, including backfilled files over a week old, which Spark skips by default.

    Each micro-batch reads all new files, so rows written together are processed together. Consumers that do not need
    this guarantee can set `batch_bytes` to process and commit a backlog incrementally.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if batch_bytes:
        options["maxBytesPerTrigger"] = batch_bytes
    return stream_session(folder.spark).readStream.load(
        folder.path, file_format, schema, **options
    )


@dataclass(frozen=True, eq=False)
class DatedTable(Table):
    """A date-partitioned table whose updates read and rewrite only the affected partitions.

    `dated_by` is the partition expression over the table's columns, such as a row's day or the first day of its month.
    Concurrent writers are not supported.
    """

    dated_by: Column

    @property
    def partition(self) -> Column:
        """The partition date expression. Out-of-range dates are clamped, so that one bad record cannot fail a job."""
        min_date, max_date = (F.lit(day).cast("date") for day in _PARTITION_RANGE)
        return F.least(F.greatest(self.dated_by, min_date), max_date)

    def partitions_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition dates of the rows in `df`."""
        return {
            day
            for (day,) in collect_bounded(
                df.select(self.partition).distinct(), MAX_PARTITIONS, "dates"
            )
        }

    def stored_partitions(self) -> set[date]:
        """Return the dates of the existing partition folders."""
        return {
            date.fromisoformat(folder.removeprefix(f"{PARTITION_COLUMN}="))
            for folder in self.location.children()
        }

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default. Files in other partitions are not listed."""
        spark = self.location.spark
        existing = self.stored_partitions()
        days = sorted(
            existing if partitions is None else existing.intersection(partitions)
        )
        if not days:
            return create_literal_df(spark, [], self.schema)
        folders = [(self.location / f"{PARTITION_COLUMN}={day}").path for day in days]
        return spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def append(
        self, df: DataFrame, load_id: str | None = None, together: Sequence[str] = ()
    ) -> None:
        """Append rows as a subfolder of each of their partitions, without rewriting existing files.

        Reusing a `load_id` overwrites that load. Rows are clustered by the `together` columns into as few files as
        possible. Spark's append mode is avoided because it would also commit task output left by a killed application.
        """
        load_df = self._laid_out(df, *together).withColumn(
            "load", F.lit(load_id or uuid.uuid4().hex)
        )
        writer = _create_writer(load_df).partitionBy(PARTITION_COLUMN, "load")
        writer.save(
            self.location.path,
            "parquet",
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )

    def replace(self, df: DataFrame, partitions: Collection[date] = ()) -> None:
        """Overwrite the partitions present in `df`, and empty any listed `partitions` that receive no rows.

        This is not atomic: Spark deletes each old folder before moving the new one in, so a crash can lose data.
        Use it only for rows that can be recomputed from other tables, and `revise` otherwise.
        """
        overwrite_partitions(
            self._laid_out(df), self.location, PARTITION_COLUMN, partitions
        )

    def revise(
        self,
        partitions: Collection[date],
        change: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the given partitions by applying `change` to their rows, without risking data loss on a crash.

        The new rows are fully staged and marked ready before any partition is overwritten. For a non-idempotent
        change, pass the stream's `batch_id`: the change is skipped if the last revision had the same id.
        """
        self.finish_revision()
        already_applied = (
            batch_id is not None and self._marks.latest().get("batch_id") == batch_id
        )
        if partitions and not already_applied:
            revised_df = change(self.read(partitions)).select(*self.schema.names)
            revised_df.write.parquet(self._staged.path, mode="overwrite")
            self._marks.add(
                {"ready": sorted(map(str, partitions)), "batch_id": batch_id}
            )
            self.finish_revision()

    def finish_revision(self) -> None:
        """Publish any pending staged revision. Writers call this before reading, to recover from an interruption."""
        state = self._marks.latest()
        if "ready" in state:
            staged_df = self.location.spark.read.schema(self.schema).parquet(
                self._staged.path
            )
            self.replace(staged_df, [date.fromisoformat(day) for day in state["ready"]])
            self._marks.add(
                {"published": state["ready"], "batch_id": state["batch_id"]}
            )

    def upsert(
        self, changes: DataFrame, key: Sequence[str], version: str | None = None
    ) -> None:
        """Insert new keys and update existing ones. The key must determine the partition.

        With a `version` column, the highest version per key is kept, whether existing or incoming. Without one,
        `changes` must have unique keys and takes precedence. Both modes are idempotent, even after a partial write.
        """
        source_df = changes.select(*self.schema.names).withColumn(
            "_version", F.col(version) if version else F.lit(1)
        )

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            target_df = existing_df.withColumn(
                "_version", F.col(version) if version else F.lit(0)
            )
            return keep_last(target_df.unionByName(source_df), key, "_version")

        partitions = self.partitions_of(changes)
        self.finish_revision()
        if partitions and partitions.isdisjoint(self.stored_partitions()):
            # All partitions are new, so a crash cannot lose existing rows and staging is unnecessary.
            self.replace(keep_last(source_df, key, "_version"), partitions)
        else:
            self.revise(partitions, merge_changes)

    @property
    def _staged(self) -> Location:
        return self.location / "_revision" / "rows"

    @property
    def _marks(self) -> JsonStateLog:
        return JsonStateLog(self.location / "_revision" / "marks")

    def _laid_out(self, df: DataFrame, *together: str) -> DataFrame:
        """Rebalance by partition date and `together` to avoid small files. Large partitions are split across tasks."""
        dated_df = df.select(*self.schema.names, self.partition.alias(PARTITION_COLUMN))
        return dated_df.hint("rebalance", PARTITION_COLUMN, *together)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that caps files at `ROWS_PER_FILE` rows, unless the session sets its own limit."""
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    return df.write.option("maxRecordsPerFile", session_limit or ROWS_PER_FILE)
