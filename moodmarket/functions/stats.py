"""Statistical aggregates that return null when undefined, instead of returning NaN or raising an error."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def has_multiple_values(column: str) -> Column:
    """Check whether the group has at least two distinct values, avoiding the floating-point error of a variance check."""
    return F.min(column) < F.max(column)


def pearson(x: str, y: str, min_rows: int = 3) -> Column:
    """Return the group's Pearson correlation of two non-null columns, or null for too few rows or a constant column."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    is_defined = (
        (F.count("*") >= min_rows) & has_multiple_values(x) & has_multiple_values(y)
    )
    return F.when(
        is_defined,
        F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation),
    )


def mean_rank(column: str, partition_col: str) -> Column:
    """Rank values within each partition, assigning tied values their average rank."""
    window = Window.partitionBy(partition_col).orderBy(column)
    return (F.rank().over(window) + F.count("*").over(window)) / 2


def calendar_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-symbol range window from `start_offset` to `end_offset` calendar days, inclusive.

    Each symbol has one row per date, so partition size is bounded by the number of dates regardless of data volume.
    """
    return (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(start_offset, end_offset)
    )
