"""Deduplicate rows by key.

These functions use aggregations, so duplicates are combined map-side before the shuffle. Even a heavily skewed
key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.feeds import ARRIVAL_ID_COLUMN


def keep_first(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str = ARRIVAL_ID_COLUMN
) -> DataFrame:
    """Return the row with the lowest `sequence_col` per key. Its values must be non-null and unique within a key."""
    return _deduplicate_by_key(df, key_cols, sequence_col, F.min_by)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str = ARRIVAL_ID_COLUMN
) -> DataFrame:
    """Return the row with the highest `sequence_col` per key. Its values must be non-null and unique within a key."""
    return _deduplicate_by_key(df, key_cols, sequence_col, F.max_by)


def ascending_nulls_last(columns: Sequence[str]) -> Column:
    """Build a composite sort key (ascending, nulls last) for use with `min_by`."""
    parts = [part for column in columns for part in (F.isnull(column), F.col(column))]
    return F.struct(*[part.alias(f"part_{i}") for i, part in enumerate(parts)])


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    sequence_col: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    # Aggregate each column separately, rather than as one struct, so unused columns can be pruned at the scan.
    agg_exprs = [
        agg_func(column, sequence_col).alias(column)
        for column in df.columns
        if column not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)
