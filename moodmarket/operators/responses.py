"""Parse stored price-feed responses into OHLC candles."""

from datetime import timedelta
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from moodmarket.functions.json import parse_strict_json
from moodmarket.functions.market import PRICE_COLUMNS
from moodmarket.functions.time import from_epoch_millis, shift_timestamp

# Lookback periods, in days, supported by the price feed.
LOOKBACKS = ("1", "7", "14", "30", "90", "180", "365", "max")
DEFAULT_LOOKBACK = "30"

FAILURE_OUTCOMES = ("timeout", "rate_limited", "http_error", "unreadable", "empty")


def lookback_span(days: int | str) -> timedelta | None:
    """Return the duration of a `LOOKBACKS` value, or None for 'max' (case-insensitive). Others raise `ValueError`."""
    period = str(days).lower()
    if period not in LOOKBACKS:
        raise ValueError(
            f"the look-back must be one of {', '.join(LOOKBACKS)}, not {days!r}"
        )
    return None if period == "max" else timedelta(days=int(period))


def in_lookback(timestamp: Column, days: int | str, as_of: Column) -> Column:
    """Check whether `timestamp` falls in the lookback window `(as_of - days, as_of]`."""
    span = lookback_span(days)
    return (
        (timestamp <= as_of)
        if span is None
        else (timestamp <= as_of) & (timestamp > shift_timestamp(as_of, -span))
    )


def lookback(candles: DataFrame, days: int | str, as_of: Column) -> DataFrame:
    """Filter candles to the lookback window of `days` ending at `as_of`."""
    return candles.filter(in_lookback(F.col("timestamp"), days, as_of))


def attach_ticker(responses: DataFrame, assets: DataFrame) -> DataFrame:
    """Add `symbol` to each response, dropping responses for untracked assets."""
    return responses.join(assets.select("coin_id", "symbol"), "coin_id")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's `body` with parsed `entries` and an `outcome`: 'ok' or one of `FAILURE_OUTCOMES`.

    `entries` is null unless the status is 200 and the body is a well-formed array of arrays of numbers or nulls.
    """
    status = F.col("status")
    entries = F.col("entries")
    bodies = F.filter(
        parse_strict_json("body", ArrayType(ArrayType(DoubleType()))),
        lambda body: F.forall(body, F.isnotnull),
    )
    outcome = (
        F.when(status.isNull(), "timeout")
        .when(status == HTTPStatus.TOO_MANY_REQUESTS.value, "rate_limited")
        .when(status != HTTPStatus.OK.value, "http_error")
        .when(entries.isNull(), "unreadable")
        .when(F.size(entries) == 0, "empty")
        .otherwise("ok")
    )
    parsed = responses.withColumn(
        "entries", F.when(status == HTTPStatus.OK.value, F.get(bodies, 0))
    )
    return parsed.withColumn("outcome", outcome).drop("body")


def expand_entries(parsed: DataFrame) -> DataFrame:
    """Explode `[epoch_ms, open, high, low, close]` entries into one candle each. Missing trailing values are null."""
    # Exploding the column directly would make Spark infer a filter on it, parsing every body a second time.
    exploded = parsed.withColumn("entry", F.explode(F.coalesce("entries", F.array())))
    prices = {
        name: F.get("entry", index) for index, name in enumerate(PRICE_COLUMNS, start=1)
    }
    candles = exploded.withColumns(
        {"timestamp": from_epoch_millis(F.get("entry", 0)), **prices}
    )
    return candles.drop("status", "outcome", "entries", "entry")


def decode_ohlc(responses: DataFrame) -> DataFrame:
    """Decode successful responses into one row per candle, dropping `status` and `body`."""
    return expand_entries(parse_responses(responses))
