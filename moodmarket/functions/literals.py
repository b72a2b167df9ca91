"""Helpers that embed settings in the query plan as literals, avoiding joins and broadcasts."""

import zlib
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sql_text(value: str) -> str:
    """Quote `value` as a SQL string literal. Dollar signs are escaped to prevent Spark's `${name}` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_name(name: str) -> str:
    """Quote `name` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal."""
    return F.expr(f"CAST(array({', '.join(map(sql_text, values))}) AS ARRAY<STRING>)")


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Build a string-to-string map literal."""
    return F.map_from_arrays(
        string_array_literal(entries.keys()), string_array_literal(entries.values())
    )


def lookup_string(entries: Mapping[str, str], key: Column) -> Column:
    """Look up `key` in a constant mapping, returning null if it is missing.

    Spark map lookups are linear scans, so the entries are hash-bucketed into small maps by the CRC32 of the key.
    """
    buckets: list[list[str]] = [[] for _ in range(1 + len(entries) // 4)]
    for name, value in entries.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)] += [
            sql_text(name),
            sql_text(value),
        ]
    maps_sql = ", ".join(f"map({', '.join(bucket)})" for bucket in buckets)
    bucket_index = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    return F.try_element_at(
        F.get(
            F.expr(f"CAST(array({maps_sql}) AS ARRAY<MAP<STRING, STRING>>)"),
            bucket_index,
        ),
        key,
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives exact size statistics and avoids a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
