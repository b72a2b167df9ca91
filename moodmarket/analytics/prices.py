"""Price history analytics: OHLC bars, lookback summaries, return distributions and cross-asset correlations."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.functions.market import earliest_non_null, latest, return_pct
from moodmarket.functions.stats import pearson
from moodmarket.functions.time import DAY, utc_date
from moodmarket.operators.gold import open_close_aggregates
from moodmarket.operators.pairs import explode_ordered_pairs
from moodmarket.operators.responses import (
    LOOKBACKS,
    in_lookback,
    lookback,
    lookback_span,
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def resample(candles: DataFrame) -> DataFrame:
    """Resample candles to daily, weekly and monthly bars in one scan by rolling up the daily bars."""
    daily = _aggregate_ohlc(
        candles.withColumns({"day": utc_date("timestamp"), "candle_count": F.lit(1)}),
        ["day"],
        "timestamp",
    )
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return _aggregate_ohlc(
        daily.select("*", F.inline(F.array(*periods))), ["grain", "period_start"], "day"
    )


def summarize_lookbacks(
    candles: DataFrame, as_of: datetime, lookbacks: Sequence[int | str] = LOOKBACKS
) -> DataFrame:
    """Return the candle count, first and last timestamps, open and close per symbol and lookback ending at `as_of`.

    Candles are pre-aggregated into 24-hour buckets counted back from `as_of`, so only buckets are exploded per lookback.
    """
    end = F.lit(as_of)
    lookback_names = list(dict.fromkeys(str(days).lower() for days in lookbacks))
    max_lookback = max(
        lookback_names, key=lambda days: lookback_span(days) or timedelta.max
    )
    days_back = F.floor(
        (F.unix_micros(end) - F.unix_micros("timestamp"))
        / (DAY // timedelta(microseconds=1))
    )
    buckets = (
        lookback(candles, max_lookback, end)
        .groupBy("symbol", days_back)
        .agg(
            F.count("*").alias("candle_count"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            *open_close_aggregates(),
        )
    )
    ranges = F.array_compact(
        F.array(
            *[
                F.when(in_lookback(F.col("last_ts"), days, end), days)
                for days in lookback_names
            ]
        )
    )
    return (
        buckets.withColumn("lookback", F.explode(ranges))
        .groupBy("symbol", "lookback")
        .agg(
            F.sum("candle_count").alias("candle_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            earliest_non_null("open_price", "first_ts").alias("open_price"),
            latest("close_price", "last_ts").alias("close_price"),
        )
    )


def compute_return_quantiles(
    candles: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Approximate candle return percentiles per symbol, using mergeable sketches with `1 / accuracy` rank error."""
    candle_return = return_pct(F.col("open"), F.col("close"))
    quantiles = F.percentile_approx(
        candle_return, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        candles.filter((F.col("open") > 0) & F.isnotnull("close"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("candle_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("found"),
        )
        .select(
            "symbol",
            "candle_count",
            F.explode("found").alias("percentile", "return_pct"),
        )
        .select("symbol", "percentile", "candle_count", "return_pct")
    )


def return_correlations(
    daily_prices: DataFrame, assets: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute the daily return correlation for each pair of tracked assets, over dates where both have a return.

    Given the daily table, the cost scales with the number of assets and dates, not with the number of candles.
    """
    returns_by_date = (
        daily_prices.join(assets, "symbol", "left_semi")
        .filter(F.isnotnull("price_change_pct"))
        .groupBy("event_date")
        .agg(
            F.sort_array(F.collect_list(F.struct("symbol", "price_change_pct"))).alias(
                "changes"
            )
        )
    )
    return (
        explode_ordered_pairs(returns_by_date, "changes")
        .select("a.*", "b.*")
        .toDF("symbol_a", "change_a", "symbol_b", "change_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("days"),
            pearson("change_a", "change_b").alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )


def _aggregate_ohlc(
    df: DataFrame, period_cols: Sequence[str], time_col: str
) -> DataFrame:
    return df.groupBy("symbol", *period_cols).agg(
        earliest_non_null("open", time_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest("close", time_col).alias("close"),
        F.sum("candle_count").alias("candle_count"),
    )
