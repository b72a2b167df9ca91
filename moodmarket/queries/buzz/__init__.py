"""Queries for asset mention volume and how it changes over time."""

from pyspark.sql import DataFrame, SparkSession

from moodmarket.analytics import buzz, network
from moodmarket.feeds import POSTS
from moodmarket.plans.snapshot import Snapshot
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.warehouse import Warehouse


def sentiment_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an asset had at least ten posts and three times its daily mean over the previous week."""
    return buzz.surges(Snapshot(spark, data_dir).daily_sentiment)


def sentiment_volatility_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an asset's net mentions were at least three standard deviations from the prior two-week mean."""
    return buzz.mood_swings(Snapshot(spark, data_dir).daily_sentiment)


def asset_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment for every asset that a title mentions as a whole word, not just its first keyword."""
    snapshot = Snapshot(spark, data_dir)
    return buzz.asset_mentions(snapshot.silver_posts, snapshot.keywords)


def comention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's PageRank centrality in the graph of assets mentioned in the same post."""
    snapshot = Snapshot(spark, data_dir)
    return network.comention_rank(snapshot.bronze_posts, snapshot.keywords)


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HyperLogLog sketches of post IDs per channel and week, and estimate distinct posts per grouping level."""
    sketches_df = buzz.post_sketches(Inputs(spark, data_dir).records(POSTS))
    description = (
        "Row count and HyperLogLog sketch of the post ids per channel and week"
    )
    return buzz.distinct_posts(
        Warehouse.scratch(spark).publish("post_sketches", sketches_df, description)
    )
