"""Copy-on-write updates and deletes that rewrite only the files containing affected rows."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.operators.bounded import collect_bounded
from moodmarket.sources.exchange import (
    FILE_COLUMN,
    MAX_FILES,
    replace_files,
    name_within,
)
from moodmarket.sources.tables import Table


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source file URL as `FILE_COLUMN` to a DataFrame read directly from a table."""
    return df.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))


def read_files(table: Table, files: Iterable[str]) -> DataFrame:
    """Read the given files of a table and add `FILE_COLUMN`."""
    paths = [(table.location / file).path for file in files]
    return with_source_file(
        table.location.spark.read.schema(table.schema).parquet(*paths)
    )


def update_rows(table: Table, changed: DataFrame, key: Sequence[str]) -> None:
    """Replace rows by key with those in `changed`, which must include `FILE_COLUMN` and is evaluated twice."""
    _rewrite_affected_files(
        table,
        changed,
        lambda df: df.join(changed, list(key), "left_anti").unionByName(
            changed[df.columns]
        ),
    )


def remove_rows(table: Table, unwanted: DataFrame, key: Sequence[str]) -> None:
    """Delete rows by key, and any files left empty. `unwanted` must include `FILE_COLUMN` and is evaluated twice."""
    _rewrite_affected_files(
        table,
        unwanted,
        lambda df: df.join(unwanted.select(*key).distinct(), list(key), "left_anti"),
    )


def _rewrite_affected_files(
    table: Table, affected_df: DataFrame, change: Callable[[DataFrame], DataFrame]
) -> None:
    files_df = (
        affected_df.select(FILE_COLUMN)
        .distinct()
        .withColumn("name", name_within(table.location, F.col(FILE_COLUMN)))
    )
    if files := dict(collect_bounded(files_df, MAX_FILES, "files to rewrite")):
        rewritten_df = change(read_files(table, files.values()))
        replace_files(table.location, files, rewritten_df, table.time_columns)
