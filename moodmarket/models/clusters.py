"""K-means clustering of assets into sentiment-sensitive and market-driven groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.functions.stats import pearson
from moodmarket.sources.location import cut_lineage

SENTIMENT_SENSITIVE = "sentiment_sensitive"
MARKET_DRIVEN = "market_driven"

_FEATURE_COLUMNS = ("sentiment_corr", "market_corr")
_CONVERGENCE_TOLERANCE = 1e-12

Point = tuple[float, float]


def compute_asset_correlations(
    daily_factors: DataFrame, min_days: int = 10
) -> DataFrame:
    """Correlate each asset's daily change with its net sentiment and the market. Drop assets missing either result."""
    return (
        daily_factors.groupBy("symbol")
        .agg(
            pearson("change", "net", min_days).alias("sentiment_corr"),
            pearson("change", "market", min_days).alias("market_corr"),
        )
        .dropna()
    )


def cluster_assets(correlations: DataFrame) -> DataFrame:
    """Add `cluster_name` to the output of `compute_asset_correlations` by running k-means (k=2) to convergence.

    The centroids are initialized to the points with the lowest and highest `sentiment_corr - market_corr`, so no random
    seed is needed. With only two centroids, neither cluster can become empty.
    """
    correlations = cut_lineage(correlations)
    sort_key = F.struct(
        F.col("sentiment_corr") - F.col("market_corr"), *_FEATURE_COLUMNS
    )
    low_centroid, high_centroid = (
        extreme and extreme[1:]
        for extreme in correlations.agg(F.min(sort_key), F.max(sort_key)).first()
    )
    if low_centroid == high_centroid:
        return correlations.withColumn("cluster_name", F.lit(MARKET_DRIVEN))
    while True:
        in_high_cluster = _squared_distance(high_centroid) < _squared_distance(
            low_centroid
        )
        means = [
            F.avg(F.when(in_cluster, F.col(feature)))
            for in_cluster in (~in_high_cluster, in_high_cluster)
            for feature in _FEATURE_COLUMNS
        ]
        previous, updated = (*low_centroid, *high_centroid), correlations.agg(
            *means
        ).first()
        low_centroid = updated[:2]
        high_centroid = updated[2:]
        if all(
            abs(old - new) <= _CONVERGENCE_TOLERANCE
            for old, new in zip(previous, updated, strict=True)
        ):
            break
    is_sensitive = (
        in_high_cluster
        if high_centroid[0] - high_centroid[1] >= low_centroid[0] - low_centroid[1]
        else ~in_high_cluster
    )
    return correlations.withColumn(
        "cluster_name",
        F.when(is_sensitive, SENTIMENT_SENSITIVE).otherwise(MARKET_DRIVEN),
    )


def _squared_distance(centroid: Point) -> Column:
    return (F.col("sentiment_corr") - centroid[0]) ** 2 + (
        F.col("market_corr") - centroid[1]
    ) ** 2
