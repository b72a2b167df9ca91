"""Landing zones: one directory of JSON Lines files per collection run, named with the run's UTC timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.bounded import collect_bounded
from moodmarket.operators.lines import parse_lines
from moodmarket.sources.location import Location
from moodmarket.sources.tables import (
    BACKLOG_BYTES,
    MAX_PARTITIONS,
    read_file_stream,
    overwrite_partitions,
)

RUN_COLUMN = "run"

_RUN_FORMAT = "yyyyMMdd_HHmmss"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def format_run_name(run_time_col: str) -> Column:
    """Format `run_time_col` as a UTC run name. Uses `to_csv` because `date_format` does not accept a time zone."""
    return F.to_csv(
        F.struct(run_time_col), {"timestampFormat": _RUN_FORMAT, "timeZone": "UTC"}
    )


def land_json(
    records: DataFrame, root: str, run_time_col: str, all_runs: DataFrame | None = None
) -> None:
    """Write each run's records to its own partition under `root`, overwriting only that partition.

    `run_time_col` identifies a record's run and is not written. Runs in `all_runs` that have no records are written
    as empty directories.
    """
    expected_runs = []
    if all_runs is not None:
        run_names = (
            all_runs.select(run_time_col)
            .distinct()
            .select(format_run_name(run_time_col))
        )
        expected_runs = [
            name for (name,) in collect_bounded(run_names, MAX_PARTITIONS, "runs")
        ]
    partitioned_df = (
        records.withColumn(RUN_COLUMN, format_run_name(run_time_col))
        .drop(run_time_col)
        .hint("rebalance", RUN_COLUMN)
    )
    overwrite_partitions(
        partitioned_df,
        Location(records.sparkSession, root),
        RUN_COLUMN,
        expected_runs,
        "json",
        **_JSON_TIMESTAMP_OPTIONS,
    )


def filter_unlanded_runs(df: DataFrame, root: str, run_time_col: str) -> DataFrame:
    """Return the rows whose run has no directory under `root`."""
    spark = df.sparkSession
    folders = create_literal_df(
        spark, [(name,) for name in Location(spark, root).children()], "folder string"
    )
    return df.join(
        folders.select(_parse_run_timestamp(F.col("folder")).alias(run_time_col)),
        run_time_col,
        "left_anti",
    )


def read_landing_lines(
    spark: SparkSession,
    root: str,
    streaming: bool = False,
    batch_bytes: int = BACKLOG_BYTES,
) -> DataFrame:
    """Read every `line` under `root`, with `landed_at` from the directory name or else the file modification time."""
    folder = Location(spark, root)
    if streaming:
        text = read_file_stream(folder, "text", "value string", batch_bytes)
    else:
        text = spark.read.text(folder.path, recursiveFileLookup=True)
    run_folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    landed_at = F.coalesce(
        _parse_run_timestamp(run_folder), "_metadata.file_modification_time"
    )
    return text.select(landed_at.alias("landed_at"), F.col("value").alias("line"))


def read_landing(
    spark: SparkSession, root: str, schema: StructType, streaming: bool = False
) -> DataFrame:
    """Read the records of all runs under `root`, with `landed_at`. Lines that are not JSON objects are skipped."""
    return parse_lines(read_landing_lines(spark, root, streaming), schema)


def _parse_run_timestamp(folder: Column) -> Column:
    timestamp_str = F.regexp_extract(folder, r"\d{8}_\d{6}", 0)
    return F.try_to_timestamp(
        F.concat(timestamp_str, F.lit("Z")), F.lit(f"{_RUN_FORMAT}X")
    )
