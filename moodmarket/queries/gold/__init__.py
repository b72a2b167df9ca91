"""Queries for the gold tables and the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.functions.time import utc_date
from moodmarket.operators import dimensions, gold
from moodmarket.operators.listings import union_feeds
from moodmarket.operators.refine import tag_symbol
from moodmarket.plans import publish
from moodmarket.plans.snapshot import Snapshot
from moodmarket.settings import CALENDAR
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.warehouse import Warehouse


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each symbol's daily open, close and percent change."""
    return publish.publish_daily_prices(
        Warehouse.scratch(spark), Snapshot(spark, data_dir).silver_prices
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each symbol's daily positive, negative, neutral and total mention counts."""
    return publish.publish_daily_sentiment(
        Warehouse.scratch(spark), Snapshot(spark, data_dir).mentions
    )


def sentiment_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both daily tables and the sentiment-price alignment fact table, and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    return publish.publish_gold(
        Warehouse.scratch(spark),
        snapshot.mentions,
        snapshot.silver_prices,
        snapshot.cutoff,
    )


def daily_prices_first_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prices from only the first candle of each day, to reconcile reports that were built that way."""
    return gold.daily_prices(
        Snapshot(spark, data_dir).silver_prices, first_candle_only=True
    )


def daily_counts_any_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions by human-assigned label. Labels outside the three known ones count only toward the total."""
    inputs = Inputs(spark, data_dir)
    rated_df = inputs.table("rated_posts").withColumn(
        "event_date_reddit", utc_date("created_utc")
    )
    return gold.daily_sentiment(tag_symbol(rated_df, inputs.keywords))


def setup_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the symbol, date and sentiment-direction dimensions, and return the union of their members."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_dimensions(
        warehouse, Inputs(spark, data_dir).table("assets"), *CALENDAR
    )
    key_columns = {
        "dim_symbol": "symbol",
        "dim_date": "event_date",
        "dim_sentiment_direction": "sentiment_direction",
    }
    member_dfs = [
        warehouse.table(name).select(
            F.lit(name).alias("dimension"),
            F.col(key).cast("string").alias("member"),
            "*",
        )
        for name, key in key_columns.items()
    ]
    return union_feeds(*member_dfs).drop(*key_columns.values())


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its symbol, date and sentiment-direction dimensions, for use in dashboards."""
    snapshot = Snapshot(spark, data_dir)
    return dimensions.star_join(
        snapshot.fact,
        dimensions.dim_symbol(snapshot.table("assets")),
        dimensions.dim_date(spark, *CALENDAR),
        dimensions.dim_sentiment_direction(spark),
    )
