"""Alignment between sentiment and price moves: rates, breakdowns, streaks and divergences."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.market import POSITIVE_DAY, aligned_flag, to_basis_points
from moodmarket.functions.sentiment import MENTION_COLUMNS, mention_counts, net_mentions
from moodmarket.functions.stats import calendar_day_window
from moodmarket.functions.time import time_bucket_start
from moodmarket.operators.gold import DAY_KEY, open_close_aggregates, with_price_change

SLICE_DIMENSIONS = (
    "category",
    "month_name",
    "weekday_name",
    "is_weekend",
    "sentiment_direction",
    "price_direction",
)


def alignment_rate(
    fact: DataFrame, by: Sequence[str] = ("symbol",), sums: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, totals of the `sums` columns, and aligned count and percentage for each `by` group."""
    counts = fact.groupBy(*by).agg(
        F.count("*").alias("days"),
        *[F.sum(column).alias(column) for column in sums],
        F.sum("aligned_flag").alias("aligned_days"),
    )
    return counts.withColumn(
        "alignment_pct", _percent(F.col("aligned_days"), F.col("days"))
    )


def slice_fact(
    star_df: DataFrame, dimensions: Sequence[str] = SLICE_DIMENSIONS
) -> DataFrame:
    """Aggregate mentions and alignment by each of the `dimensions`, plus a grand total, in a single pass."""
    values = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("(none)"))
        for name in dimensions
    } | {"all": F.lit("all")}
    unpivoted = star_df.withColumns(values).unpivot(
        [*MENTION_COLUMNS, "aligned_flag"], list(values), "slice_name", "slice_value"
    )
    return alignment_rate(unpivoted, ["slice_name", "slice_value"], MENTION_COLUMNS)


def get_symbol_series(fact: DataFrame, symbol: str) -> DataFrame:
    """Return one symbol's fact rows in date order, with the row number in `position`."""
    position = F.row_number().over(Window.partitionBy("symbol").orderBy("event_date"))
    return (
        fact.filter(F.col("symbol") == symbol)
        .withColumn("position", position)
        .orderBy("event_date")
    )


def daily_summary(fact: DataFrame) -> DataFrame:
    """Return daily counts of discussed, aligned and opposed symbols, along with the most-mentioned symbol."""
    mentions = F.col("total_mentions")
    return fact.groupBy("event_date").agg(
        F.count("*").alias("symbols"),
        F.count_if(mentions > 0).alias("discussed_symbols"),
        F.sum("aligned_flag").alias("aligned_symbols"),
        F.count_if(_is_opposed()).alias("opposed_symbols"),
        _percent(F.sum("aligned_flag"), F.count("*")).alias("alignment_pct"),
        F.sum(mentions).alias("total_mentions"),
        F.min_by("symbol", F.when(mentions > 0, F.struct(-mentions, "symbol"))).alias(
            "top_symbol"
        ),
    )


def channel_alignment(posts: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Compute each channel's alignment rate. A call is the channel's sentiment on a symbol on a day with price data."""
    channel_sentiment = (
        posts.filter(F.isnotnull("subreddit"))
        .groupBy("subreddit", "symbol", F.col("event_date_reddit").alias("event_date"))
        .agg(*mention_counts())
    )
    calls = channel_sentiment.join(daily_prices, list(DAY_KEY)).withColumn(
        "aligned", _is_aligned()
    )
    return calls.groupBy("subreddit").agg(
        F.sum("total_mentions").alias("post_count"),
        F.count("*").alias("calls"),
        F.count_if(net_mentions() != 0).alias("decided_calls"),
        F.sum("aligned").alias("aligned_calls"),
        _percent(F.sum("aligned"), F.count("*")).alias("alignment_pct"),
    )


def streaks(fact: DataFrame, min_days: int = 2) -> DataFrame:
    """Find the maximal runs of consecutive calendar days on which a symbol was aligned."""
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the group key.
    streak_id = F.unix_date("event_date") - F.row_number().over(
        Window.partitionBy("symbol").orderBy("event_date")
    )
    return (
        fact.filter(F.col("aligned_flag") == 1)
        .withColumn("run", streak_id)
        .groupBy("symbol", "run")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            F.count("*").alias("days"),
            F.count_if(F.col("price_direction") == POSITIVE_DAY).alias("positive_days"),
            F.sum("total_mentions").alias("total_mentions"),
        )
        .filter(F.col("days") >= min_days)
        .drop("run")
    )


def divergences(fact: DataFrame) -> DataFrame:
    """Find days when the price moved against sentiment, ranked per date by abs(net mentions * price change).

    Only symbols with keywords can have sentiment, so the keyword list bounds the size of each window partition.
    """
    rank_window = Window.partitionBy("event_date").orderBy(F.desc("strength"), "symbol")
    opposed = fact.filter(_is_opposed()).select(
        *DAY_KEY,
        F.when(net_mentions() > 0, "bullish_but_fell")
        .otherwise("bearish_but_rose")
        .alias("kind"),
        net_mentions().alias("net_mentions"),
        "price_change_pct",
        (
            F.abs(net_mentions() * to_basis_points(F.col("price_change_pct"))) / 100
        ).alias("strength"),
    )
    return opposed.withColumn("day_rank", F.row_number().over(rank_window))


def rolling_signals(fact: DataFrame, days: int = 7) -> DataFrame:
    """Add trailing sentiment, mention volume, return, volatility and alignment columns, suffixed with `_<days>d`."""
    trailing_window = calendar_day_window(1 - days, 0)
    row_count = F.count("*").over(trailing_window)
    mentions = F.sum("total_mentions").over(trailing_window)
    signals = {
        "days": row_count,
        "mentions": mentions,
        "net": F.try_divide(F.sum(net_mentions()).over(trailing_window), mentions),
        "mean_change": F.avg(to_basis_points(F.col("price_change_pct"))).over(
            trailing_window
        )
        / 100,
        "volatility": F.stddev_samp("price_change_pct").over(trailing_window),
        "alignment_pct": _percent(
            F.sum("aligned_flag").over(trailing_window), row_count
        ),
    }
    return fact.withColumns(
        {f"{name}_{days}d": signal for name, signal in signals.items()}
    )


def intraday_alignment(
    posts: DataFrame, candles: DataFrame, period: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Compute alignment as in the fact table, but per symbol and `period`. Periods without candles are omitted."""
    prices = candles.groupBy(
        "symbol", time_bucket_start("timestamp", period).alias("period_start")
    ).agg(*open_close_aggregates())
    sentiment = posts.groupBy(
        "symbol", time_bucket_start("created_ts", period).alias("period_start")
    ).agg(*mention_counts())
    periods = with_price_change(prices).join(
        sentiment, ["symbol", "period_start"], "left"
    )
    return periods.fillna(0, subset=list(MENTION_COLUMNS)).select(
        "symbol",
        "period_start",
        "positive_mentions",
        "negative_mentions",
        "total_mentions",
        "price_change_pct",
        _is_aligned().alias("aligned_flag"),
    )


def _is_aligned() -> Column:
    return aligned_flag(
        F.col("positive_mentions"),
        F.col("negative_mentions"),
        F.col("price_change_pct"),
    )


def _is_opposed() -> Column:
    return net_mentions() * F.signum("price_change_pct") < 0


def _percent(numerator: Column, denominator: Column) -> Column:
    return 100 * numerator / denominator
