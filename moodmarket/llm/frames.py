"""DataFrame helpers shared across operators: materializing intermediate results and joining on skewed keys."""

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.sources.location import (
    Location,
    remove_if_scratch,
    create_scratch_folder,
)

MAX_BROADCAST_GROUPS = 20_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the rows to shared storage so they survive executor loss, and release the upstream shuffle files."""
    folder = create_scratch_folder(rows.sparkSession)
    with releasing_shuffles(rows.sparkSession):
        rows.write.parquet(folder.path, compression=compression)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _materialized_locations[materialized] = folder
    return materialized


def delete_materialized(materialized: DataFrame) -> None:
    """Delete a DataFrame's scratch folder. Pass the exact object returned by `materialize`, after its last read."""
    remove_if_scratch(_materialized_locations.pop(materialized))


def skew_join_groups(
    rows: DataFrame, groups: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Inner-join `rows` to `groups`, a materialized table with a few narrow rows per key, handling key skew.

    `size_col` holds each group's row count. The largest groups, up to `MAX_BROADCAST_GROUPS`, use a broadcast join so
    their rows are not shuffled. Each remaining group is too small a fraction of all rows to skew the shuffle.
    """
    if groups.count() <= MAX_BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), key)
    hot_keys = F.broadcast(
        materialize(
            groups.orderBy(F.desc(size_col), key)
            .limit(MAX_BROADCAST_GROUPS)
            .select(key)
        )
    )
    broadcast_joined = rows.join(
        F.broadcast(groups.join(hot_keys, key, "left_semi")), key
    )
    return broadcast_joined.unionByName(
        rows.join(hot_keys, key, "left_anti").join(groups, key)
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct so the caller's column names cannot collide with an operator's."""
    return F.struct("*").alias("row")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
