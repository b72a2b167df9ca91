"""Generate pairs of tracked items for pairwise reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_ordered_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode the sorted array `array_col` into one row per pair of elements, with `a` before `b`.

    Use only on arrays whose length is bounded by configuration rather than data size, such as the keywords in a
    title or the tracked assets on a date. Aggregate the result immediately so that pairs are combined map-side
    instead of being shuffled individually.
    """
    exploded = df.select("*", F.posexplode_outer(array_col).alias("_place", "a"))
    remaining_items = F.slice(array_col, F.col("_place") + 2, F.size(array_col))
    return exploded.withColumn("b", F.explode(remaining_items)).drop(
        array_col, "_place"
    )
