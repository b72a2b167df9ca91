"""Column expressions for open and close prices, returns and sentiment-price alignment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_DAY = "positive_day"
NEGATIVE_DAY = "negative_day"
NEUTRAL_DAY = "neutral_day"
PRICE_FLAT = "price_flat"

PRICE_COLUMNS = ("open", "high", "low", "close")


def earliest_non_null(value_col: str, time_col: str = "timestamp") -> Column:
    """Return the group's earliest non-null value. Uses partial aggregation before the shuffle and needs no sort."""
    return F.min_by(value_col, F.when(F.isnotnull(value_col), F.col(time_col)))


def latest(value_col: str, time_col: str = "timestamp") -> Column:
    """Return the group's latest non-null value."""
    return F.max_by(value_col, F.when(F.isnotnull(value_col), F.col(time_col)))


def return_pct(start: Column, end: Column) -> Column:
    """Return the percent change from `start` to `end`, or null if either is null or `start` is zero."""
    return F.try_divide(end - start, start) * 100


def pct_change(start: Column, end: Column) -> Column:
    """Return `return_pct` rounded to two decimals, with ties rounded away from zero.

    Rounding to ten decimals first removes floating-point error, which would otherwise affect how ties are rounded.
    """
    return F.round(F.round(return_pct(start, end), 10), 2)


def to_basis_points(pct: Column) -> Column:
    """Convert a two-decimal percentage to whole basis points, so sums and products are exact in any order."""
    return F.rint(pct * 100)


def sentiment_direction(positive: Column, negative: Column) -> Column:
    """Return the direction with more mentions, or `NEUTRAL_DAY` if there is a tie or there are no posts."""
    return (
        F.when(positive > negative, POSITIVE_DAY)
        .when(positive < negative, NEGATIVE_DAY)
        .otherwise(NEUTRAL_DAY)
    )


def price_direction(change: Column) -> Column:
    """Return the direction of a price change, or `PRICE_FLAT` for zero or null."""
    return (
        F.when(change > 0, POSITIVE_DAY)
        .when(change < 0, NEGATIVE_DAY)
        .otherwise(PRICE_FLAT)
    )


def aligned_flag(positive: Column, negative: Column, change: Column) -> Column:
    """Return 1 if net sentiment and price change have the same sign, else 0. Neutral sentiment on a flat day is 0."""
    return F.when((positive - negative) * F.signum(change) > 0, 1).otherwise(0)
