"""Schemas and readers for the corpus tables, stored as `<name>.parquet` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its schema in `SCHEMAS`, dropping any extra columns."""
    raw_df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    return conform_to_schema(raw_df, SCHEMAS[name])


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Only the columns of a flat schema such as "id bigint, text string", cast to its types."""
    return df.selectExpr(
        *(f"cast({column.replace(' ', ' AS ')})" for column in schema.split(", "))
    )
