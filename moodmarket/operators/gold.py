"""Gold tables: daily prices, daily sentiment, and the fact table that joins them.

Both feeds are aggregated to one row per symbol and day before the join, so partial aggregation absorbs the skew
from popular symbols and the join handles only daily rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.functions.market import (
    aligned_flag,
    earliest_non_null,
    latest,
    pct_change,
    price_direction,
    sentiment_direction,
)
from moodmarket.functions.sentiment import MENTION_COLUMNS, mention_counts
from moodmarket.functions.time import utc_date

DAY_KEY = ("symbol", "event_date")


def open_close_aggregates() -> list[Column]:
    """Return aggregates for `open_price` (earliest non-null open) and `close_price` (latest non-null close)."""
    return [
        earliest_non_null("open").alias("open_price"),
        latest("close").alias("close_price"),
    ]


def with_price_change(prices: DataFrame) -> DataFrame:
    """Add `price_change_pct`, the percent change from `open_price` to `close_price`."""
    return prices.withColumn(
        "price_change_pct", pct_change(F.col("open_price"), F.col("close_price"))
    )


def daily_prices(candles: DataFrame, first_candle_only: bool = False) -> DataFrame:
    """Compute open, close and percent change per symbol and UTC day from deduplicated candles (batch or streaming).

    With `first_candle_only`, both prices come from the day's earliest candle, even if null. Use this to reconcile
    with reports that use an ordered window without an explicit frame.
    """
    if first_candle_only:
        agg_exprs = [
            F.min_by(price, "timestamp").alias(f"{price}_price")
            for price in ("open", "close")
        ]
    else:
        agg_exprs = open_close_aggregates()
    return with_price_change(
        candles.groupBy("symbol", utc_date("timestamp").alias("event_date")).agg(
            *agg_exprs
        )
    )


def daily_sentiment(posts: DataFrame) -> DataFrame:
    """Count mentions by label and in total per symbol and UTC day from silver posts (batch or streaming)."""
    return posts.groupBy("symbol", F.col("event_date_reddit").alias("event_date")).agg(
        *mention_counts()
    )


def filter_after_date(df: DataFrame, cutoff: date | None) -> DataFrame:
    """Return rows with `event_date` strictly after `cutoff`, or all rows if `cutoff` is None."""
    return (
        df
        if cutoff is None
        else df.filter(F.col("event_date") > F.lit(cutoff.isoformat()).cast("date"))
    )


def to_fact(daily_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Project daily mention counts and prices onto the fact schema, plus any extra columns in `also`."""
    positive = F.col("positive_mentions")
    negative = F.col("negative_mentions")
    change = F.col("price_change_pct")
    return daily_df.select(
        *DAY_KEY,
        *MENTION_COLUMNS,
        "open_price",
        "close_price",
        "price_change_pct",
        sentiment_direction(positive, negative).alias("sentiment_direction"),
        price_direction(change).alias("price_direction"),
        aligned_flag(positive, negative, change).alias("aligned_flag"),
        *also,
    )


def sentiment_price_fact(
    prices: DataFrame, sentiment: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Build the fact table by left joining daily prices after `cutoff` to sentiment. Missing counts default to 0."""
    joined = filter_after_date(prices, cutoff).join(sentiment, list(DAY_KEY), "left")
    return to_fact(joined.fillna(0, subset=list(MENTION_COLUMNS)))
