"""Graph analytics over the tracked assets, with edges from co-mentions or price correlations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.literals import create_literal_df
from moodmarket.functions.text import extract_symbols
from moodmarket.operators.graph import connected_components, pagerank
from moodmarket.operators.pairs import explode_ordered_pairs
from moodmarket.settings import Keywords


def comention_rank(
    posts: DataFrame, keywords: Keywords, damping: float = 0.85
) -> DataFrame:
    """Compute each asset's PageRank, weighting edges by the number of posts that mention both assets."""
    symbol_sets = posts.groupBy(
        F.sort_array(extract_symbols("text", keywords)).alias("named")
    ).agg(F.count("*").alias("posts"))
    edges = (
        explode_ordered_pairs(symbol_sets, "named")
        .groupBy("a", "b")
        .agg(F.sum("posts").alias("weight"))
    )
    nodes = create_literal_df(
        posts.sparkSession,
        [(symbol,) for symbol in set(keywords.values())],
        "node string",
    )
    return pagerank(nodes, edges, damping).withColumnRenamed("node", "symbol")


def find_correlated_groups(
    correlations: DataFrame, assets: DataFrame, min_correlation: float = 0.7
) -> DataFrame:
    """Group assets into connected components of strongly correlated pairs, each labeled by its smallest symbol."""
    correlated_pairs = correlations.filter(F.round("correlation", 6) >= min_correlation)
    edges = correlated_pairs.select(
        F.col("symbol_a").alias("a"), F.col("symbol_b").alias("b")
    )
    groups = connected_components(
        assets.select(F.col("symbol").alias("node")), edges
    ).toDF("symbol", "group_symbol")
    return groups.withColumn(
        "group_size", F.count("*").over(Window.partitionBy("group_symbol"))
    )
