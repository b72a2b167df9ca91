"""Size-checked collect: the library's single entry point for collecting a list of rows to the driver."""

from pyspark.sql import DataFrame, Row


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as settings or dates. Raise rather than truncate if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}, but found more")
    return rows
