"""Parse JSON Lines landing files into typed records, infer their schema, and report rejected lines."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from moodmarket.feeds import Feed
from moodmarket.functions.json import parse_strict_json
from moodmarket.functions.literals import (
    create_literal_df,
    sql_name,
    string_array_literal,
)
from moodmarket.functions.time import parse_iso_timestamp

KINDS_SCHEMA = (
    StructType()
    .add("column_name", StringType())
    .add("kind", StringType())
    .add("uses", LongType())
)

# Represents every 64-bit integer exactly and also supports fractional values.
_EXACT_DECIMAL_TYPE = "decimal(38,18)"


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace `line` with the parsed fields of `schema` in a batch or streaming DataFrame.

    Lines that are not a single JSON object are dropped. Missing fields and type mismatches become null.
    """
    timestamp_cols = [
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    ]
    raw_schema = StructType(
        [
            StructField(
                field.name,
                StringType() if field.name in timestamp_cols else field.dataType,
            )
            for field in schema
        ]
    )
    passthrough_cols = [column for column in lines.columns if column != "line"]
    records = lines.select(
        *passthrough_cols, F.inline(parse_strict_json("line", raw_schema))
    )
    return records.withColumns(
        {name: parse_iso_timestamp(F.col(sql_name(name))) for name in timestamp_cols}
    )


def infer_types(lines: DataFrame, hints: Mapping[str, str] | None = None) -> DataFrame:
    """Return the `column_name`, `data_type` and `hinted` flag of every top-level field in the data or in `hints`.

    Schema hints take precedence. All other types come from `infer_types_from_kinds`.
    """
    hints = hints or {}
    inferred = infer_types_from_kinds(
        count_value_kinds(filter_lines_with_unknown_fields(lines, hints), hints)
    ).drop("uses")
    hinted = create_literal_df(
        lines.sparkSession, hints.items(), "column_name string, data_type string"
    )
    return inferred.withColumn("hinted", F.lit(False)).unionByName(
        hinted.withColumn("hinted", F.lit(True))
    )


def filter_lines_with_unknown_fields(
    lines: DataFrame, known_fields: Collection[str]
) -> DataFrame:
    """Return JSON object lines with a field not in `known_fields`. Listing keys is cheaper than parsing values."""
    unknown_fields = F.array_except(
        F.json_object_keys("line"), string_array_literal(known_fields)
    )
    return lines.filter(
        (F.size(unknown_fields) > 0)
        & (F.size(parse_strict_json("line", StructType())) == 1)
    )


def count_value_kinds(lines: DataFrame, known_fields: Collection[str]) -> DataFrame:
    """Count occurrences (`uses`) per field and value `kind`, excluding `known_fields`. Duplicate keys each count."""

    def parse_value(field: Column) -> Column:
        return field.withField(
            "value",
            F.coalesce(F.try_parse_json(field.value), field.value.cast("variant")),
        )

    # A variant cannot hold a nested object with duplicate keys, so fall back to parsing each value separately.
    fallback_fields = F.transform(
        F.map_entries(F.from_json("line", "map<string, string>")), parse_value
    )
    fields = F.coalesce(
        F.map_entries(F.from_json("line", "map<string, variant>")), fallback_fields
    )
    values = lines.select(F.inline_outer(fields)).filter(
        ~F.col("key").isin(list(known_fields))
    )
    kind = F.schema_of_variant("value")
    exceeds_safe_int = ~F.col("value").try_cast("bigint").between(-(2**53), 2**53)
    kind = F.when((kind == "BIGINT") & exceeds_safe_int, "HUGE").otherwise(
        F.regexp_extract(kind, "[A-Z]+", 0)
    )
    return values.groupBy("key", kind).count().toDF(*KINDS_SCHEMA.names)


def infer_types_from_kinds(
    kind_counts: DataFrame, integer_type: str = "bigint"
) -> DataFrame:
    """Infer each field's `data_type` and total `uses` from the `count_value_kinds` output of any number of batches.

    A field is boolean, `integer_type` or double if all its values are. Otherwise it is a string, so nested values
    are kept as JSON text. If `integer_type` is double and an integer is too large to be represented exactly, the
    field becomes a decimal.
    """
    kind = F.nullif(F.col("kind"), F.lit("VOID"))
    all_integers = F.every(kind.isin("BIGINT", "HUGE"))
    all_numbers = F.every(kind.isin("BIGINT", "HUGE", "DOUBLE", "DECIMAL"))
    data_type = (
        F.when(F.every(kind == "BOOLEAN"), "boolean")
        .when(
            all_numbers & F.some(kind == "HUGE") & F.lit(integer_type == "double"),
            _EXACT_DECIMAL_TYPE,
        )
        .when(all_integers, integer_type)
        .when(all_numbers, "double")
        .otherwise("string")
    )
    return kind_counts.groupBy("column_name").agg(
        data_type.alias("data_type"), F.sum("uses").alias("uses")
    )


def rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the non-blank lines rejected from the feed's raw table, with the first applicable `reason`."""
    required_schema = StructType(
        [
            StructField(feed.id_field, StringType()),
            StructField(feed.time_field, StringType()),
        ]
    )
    non_blank_lines = lines.filter(F.col("line").rlike(r"[^ \t]"))
    parsed = non_blank_lines.withColumn(
        "record", F.explode_outer(parse_strict_json("line", required_schema))
    )
    return parsed.select(
        *lines.columns, _rejection_reason(F.col("record"), feed).alias("reason")
    ).filter(F.isnotnull("reason"))


def find_type_mismatches(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace `line` with one row per value that `parse_lines` sets to null because of a type mismatch."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    passthrough = F.struct(
        *[column for column in lines.columns if column != "line"]
    ).alias("_line")
    raw_df = lines.select(
        passthrough,
        F.explode(parse_strict_json("line", string_schema)).alias("_written"),
        "line",
    )
    mismatches = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.when(F.isnull(sql_name(field.name)), F.col("_written")[field.name]).alias(
                "value"
            ),
        )
        for field in non_string_fields or schema
    ]
    return (
        parse_lines(raw_df, schema)
        .select("_line.*", F.inline(F.array(*mismatches)))
        .filter(F.isnotnull("value"))
    )


def _rejection_reason(record: Column, feed: Feed) -> Column:
    return (
        F.when(record.isNull(), "malformed")
        .when(record[feed.id_field].isNull(), "missing_key")
        .when(record[feed.time_field].isNull(), "missing_time")
        .when(parse_iso_timestamp(record[feed.time_field]).isNull(), "bad_time")
    )
