"""Collection jobs that turn stored forum listings and price responses into landed records, plus steps and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.analytics import collection
from moodmarket.feeds import FEEDS, POSTS, PRICES
from moodmarket.operators import listings, responses
from moodmarket.operators.refine import deduplicate_by_arrival
from moodmarket.plans import collect
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.landing import read_landing
from moodmarket.sources.location import create_scratch_folder


def collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's newest keyword-tagged posts to JSON landing files, and return the landed records."""
    inputs = Inputs(spark, data_dir)
    root = create_scratch_folder(spark).path
    collect.collect_posts(
        inputs.table("listings"), root, inputs.channels, inputs.keywords
    )
    return read_landing(spark, root, POSTS.record).withColumnRenamed(
        "landed_at", "fetched_at"
    )


def collect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's last 30 days of tracked-asset candles to JSON landing files, and return the landed records."""
    inputs = Inputs(spark, data_dir)
    root = create_scratch_folder(spark).path
    collect.collect_prices(inputs.table("payloads"), root, inputs.table("assets"))
    return read_landing(spark, root, PRICES.record).withColumnRenamed(
        "landed_at", "fetched_at"
    )


def union_post_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all landed posts and stored listings into one schema, without filtering or deduplication."""
    inputs = Inputs(spark, data_dir)
    landed_df = inputs.records(POSTS).withColumn("feed", F.lit("landed"))
    listings_df = listings.normalize_listings(inputs.table("listings")).withColumn(
        "feed", F.lit("listing")
    )
    return listings.union_feeds(landed_df, listings_df).select(
        "feed", *POSTS.record.names
    )


def newest_posts_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 newest distinct posts per tracked channel, across all runs."""
    inputs = Inputs(spark, data_dir)
    tracked_df = listings.filter_channels(
        deduplicate_by_arrival(inputs.records(POSTS), POSTS), inputs.channels
    )
    return listings.newest_per_channel(tracked_df).select(
        "subreddit", "position", "post_id", "text", "created_utc"
    )


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every stored listing to a typed post record with its fetch time."""
    return listings.normalize_listings(Inputs(spark, data_dir).table("listings"))


def filter_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings from tracked channels."""
    return listings.filter_channels(
        normalize_listings(spark, data_dir), Inputs(spark, data_dir).channels
    )


def newest_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that the post collector processes: the 500 newest per run and tracked channel."""
    return listings.newest_per_channel(
        filter_channels(spark, data_dir), per=["fetched_at"]
    )


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings of any channel or age with a keyword in the title, to show what a wider collection could land."""
    return listings.filter_keywords(
        normalize_listings(spark, data_dir), Inputs(spark, data_dir).keywords
    )


def listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that exceeded the limit, mentioned no asset, or landed, per run and tracked channel."""
    return collection.listing_funnel(
        filter_channels(spark, data_dir), Inputs(spark, data_dir).keywords
    )


def attach_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored price responses for tracked assets, each with its ticker."""
    inputs = Inputs(spark, data_dir)
    return responses.attach_ticker(inputs.table("payloads"), inputs.table("assets"))


def decode_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid price responses, including untracked assets, into candles with their response metadata."""
    return responses.decode_ohlc(Inputs(spark, data_dir).table("payloads"))


def failed_price_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed price fetches by run and asset, with the failure reason and whether a retry succeeded."""
    return collection.find_failed_fetches(attach_ticker(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delays in days, which show how long late data can still change a published day."""
    inputs = Inputs(spark, data_dir)
    return listings.union_feeds(
        *[
            collection.compute_arrival_delays(inputs.records(feed), feed)
            for feed in FEEDS
        ]
    )
