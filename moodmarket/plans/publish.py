"""Publish the gold and dimension tables by name, replacing any existing versions."""

from datetime import date

from pyspark.sql import DataFrame

from moodmarket.catalog import FACT_TABLE
from moodmarket.operators import dimensions, gold
from moodmarket.parallel import run_in_parallel
from moodmarket.sources.warehouse import Warehouse


def publish_daily_prices(warehouse: Warehouse, silver_prices: DataFrame) -> DataFrame:
    """Rebuild `daily_prices` from all candles."""
    return warehouse.publish("daily_prices", gold.daily_prices(silver_prices))


def publish_daily_sentiment(warehouse: Warehouse, silver_posts: DataFrame) -> DataFrame:
    """Rebuild `daily_sentiment` from all posts."""
    return warehouse.publish("daily_sentiment", gold.daily_sentiment(silver_posts))


def publish_fact(warehouse: Warehouse, cutoff: date | None) -> DataFrame:
    """Rebuild the fact table from the registered `daily_prices` and `daily_sentiment` tables."""
    fact = gold.sentiment_price_fact(
        warehouse.table("daily_prices"), warehouse.table("daily_sentiment"), cutoff
    )
    return warehouse.publish(FACT_TABLE, fact)


def publish_gold(
    warehouse: Warehouse,
    silver_posts: DataFrame,
    silver_prices: DataFrame,
    cutoff: date | None,
) -> DataFrame:
    """Rebuild both daily tables, then rebuild and return the fact table."""
    run_in_parallel(
        warehouse.spark,
        lambda: publish_daily_sentiment(warehouse, silver_posts),
        lambda: publish_daily_prices(warehouse, silver_prices),
    )
    return publish_fact(warehouse, cutoff)


def publish_dimensions(
    warehouse: Warehouse, assets: DataFrame, start_date: date, end_date: date
) -> None:
    """Create or replace the three dimension tables, with `dim_date` covering `start_date` to `end_date`."""
    spark = warehouse.spark
    calendar = dimensions.dim_date(spark, start_date, end_date)
    run_in_parallel(
        spark,
        lambda: warehouse.publish("dim_symbol", dimensions.dim_symbol(assets)),
        lambda: warehouse.publish("dim_date", calendar),
        lambda: warehouse.publish(
            "dim_sentiment_direction", dimensions.dim_sentiment_direction(spark)
        ),
    )
