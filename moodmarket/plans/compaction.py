"""Compact the small files written by streams while preserving exactly-once reads.

Files are merged only if exactly the same streams have read them, and the output reuses one input file's name.
A stream therefore either skips the output, having read all its rows, or reads it once, having read none. Run
compaction between updates. Only streams with checkpoints in the warehouse are taken into account.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.feeds import FEEDS, LAYERS
from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.bounded import collect_bounded
from moodmarket.operators.listings import union_feeds
from moodmarket.parallel import run_in_parallel
from moodmarket.sources.exchange import MAX_FILES, replace_files, name_within
from moodmarket.sources.location import materialize_to_parquet
from moodmarket.sources.updates import read_files
from moodmarket.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20
LAYER_TABLES = tuple(f"{layer}_{feed.name}" for feed in FEEDS for layer in LAYERS)


def compact_tables(
    warehouse: Warehouse,
    target_bytes: int = TARGET_FILE_BYTES,
    names: Sequence[str] = LAYER_TABLES,
) -> None:
    """Compact each table's files smaller than half of `target_bytes` to about the target size. Rows are unchanged."""
    reads = materialize_to_parquet(_read_checkpointed_files(warehouse))
    run_in_parallel(
        warehouse.spark,
        *[
            partial(_compact_table, warehouse, name, reads, target_bytes)
            for name in names
        ],
    )


def _read_checkpointed_files(warehouse: Warehouse) -> DataFrame:
    """List each checkpointed source file's `path` and `stream`, and whether its batch is uncommitted (`open`)."""
    spark = warehouse.spark
    checkpoints = warehouse.root / "checkpoints"
    reads = [create_literal_df(spark, [], "path string, stream string, open boolean")]
    for stream in checkpoints.children():
        if source_logs := (checkpoints / stream).matching("sources/*"):
            last_committed_batch = max(
                map(int, (checkpoints / stream / "commits").children()), default=-1
            )
            entries = spark.read.json(
                [log.path for log in source_logs], "path string, batchId bigint"
            )
            is_uncommitted = (F.col("batchId") > last_committed_batch).alias("open")
            reads.append(
                entries.select("path", F.lit(stream).alias("stream"), is_uncommitted)
            )
    return union_feeds(*reads)


def _compact_table(
    warehouse: Warehouse, name: str, reads: DataFrame, target_bytes: int
) -> None:
    spark = warehouse.spark
    table = warehouse.stored_table(name)
    data_files = spark.read.load(
        table.location.path, "binaryFile", recursiveFileLookup=True
    )
    url = F.col("_metadata.file_path")
    file_sizes = data_files.select(
        url.alias("url"), name_within(table.location, url).alias("file"), "length"
    )
    readers = reads.groupBy(
        name_within(table.location, F.col("path")).alias("file")
    ).agg(
        F.sort_array(F.collect_set("stream")).alias("streams"),
        F.bool_or("open").alias("open"),
    )
    # Skip files in uncommitted batches, because a stream rereads them when it retries the batch.
    small_files = (
        file_sizes.filter(2 * F.col("length") < target_bytes)
        .join(readers, "file", "left")
        .filter("open IS NOT TRUE")
    )
    preceding_bytes = F.sum("length").over(
        Window.partitionBy("streams").orderBy("file")
    ) - F.col("length")
    group_window = Window.partitionBy("streams", "group")
    merge_plan = (
        small_files.withColumn("group", F.floor(preceding_bytes / target_bytes))
        .select(
            "url",
            "file",
            F.min("file").over(group_window).alias("target"),
            F.count("*").over(group_window).alias("files"),
        )
        .filter("files > 1")
    )
    if merges := collect_bounded(merge_plan.drop("files"), MAX_FILES, "small files"):
        files = {merge.url: merge.file for merge in merges}
        targets = {merge.file: merge.target for merge in merges}
        replace_files(
            table.location,
            files,
            read_files(table, targets),
            table.time_columns,
            targets,
        )
    warehouse.register(name, table)
