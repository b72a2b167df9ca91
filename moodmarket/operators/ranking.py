"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 256


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based rank in `position`.

    Avoids shuffling a whole group to one task. For small limits, Spark applies the window group limit map-side.
    For larger limits, groups are salted first and only the top rows of each salt bucket enter the final ranking.
    """
    if limit < 0:
        raise ValueError(f"the limit must not be negative, but is {limit}")

    def select_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_n(
            df, *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        )
    return select_top_n(df, *group_cols)
