"""Price returns following forum activity: forward returns per post, event studies and a strategy backtest."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.market import to_basis_points, return_pct
from moodmarket.functions.sentiment import net_mentions
from moodmarket.functions.stats import calendar_day_window
from moodmarket.functions.time import DAY
from moodmarket.operators.gold import DAY_KEY
from moodmarket.operators.running import join_quotes_as_of


def price_at_post(
    posts: DataFrame, candles: DataFrame, max_age: timedelta
) -> DataFrame:
    """As-of join each post to its symbol's latest non-null open and its timestamp, looking back at most `max_age`."""
    open_prices = _select_open_prices(candles.filter(F.isnotnull("open")))
    joined = join_quotes_as_of(
        posts, "created_ts", open_prices, {"quote": timedelta(0)}, max_age
    )
    return joined.select(
        *posts.columns, F.col("quote.timestamp").alias("candle_ts"), "quote.price"
    )


def compute_forward_returns(posts: DataFrame, candles: DataFrame) -> DataFrame:
    """For each post, compute its symbol's price at creation time and 24 hours later, and the return between them.

    Each price is the latest positive open that is at most 24 hours old.
    """
    open_prices = _select_open_prices(candles.filter(F.col("open") > 0))
    joined = join_quotes_as_of(
        posts,
        "created_ts",
        open_prices,
        {"at_post": timedelta(0), "later": DAY},
        max_age=DAY,
    )
    start_price = F.col("at_post.price")
    end_price = F.col("later.price")
    return joined.select(
        "post_id",
        "symbol",
        "sentiment_label",
        start_price.alias("price_at_post"),
        end_price.alias("price_after_24h"),
        return_pct(start_price, end_price).alias("return_pct"),
    )


def run_event_study(
    events: DataFrame, daily_prices: DataFrame, max_offset: int = 3
) -> DataFrame:
    """Aggregate daily price changes around events by the event's `sentiment_direction` and the day offset."""
    event_offsets = events.withColumn(
        "offset_days", F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))
    )
    change_bps = to_basis_points(F.col("price_change_pct"))
    return (
        event_offsets.withColumn("event_date", F.date_add("event_date", "offset_days"))
        .join(daily_prices.filter(F.isnotnull("price_change_pct")), list(DAY_KEY))
        .groupBy("sentiment_direction", "offset_days")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(change_bps > 0).alias("up_count"),
            (F.avg(change_bps) / 100).alias("mean_change_pct"),
            (F.median(change_bps) / 100).alias("median_change_pct"),
        )
    )


def backtest(fact: DataFrame) -> DataFrame:
    """Backtest a long/short strategy based on the previous day's sentiment against an always-long baseline, per symbol.

    Assumes a constant position size and no transaction costs.
    """
    cumulative_window = calendar_day_window(Window.unboundedPreceding, 0)
    gain = F.col("gain")
    position = F.coalesce(
        F.signum(F.sum(net_mentions()).over(calendar_day_window(-1, -1))), F.lit(0)
    )
    trading_days = (
        fact.withColumns(
            {"position": position, "change": to_basis_points(F.col("price_change_pct"))}
        )
        .filter(F.isnotnull("change"))
        .withColumn("gain", F.col("position") * F.col("change"))
        .withColumn("balance", F.sum(gain).over(cumulative_window))
        .withColumn(
            "drawdown",
            F.greatest(F.max("balance").over(cumulative_window), F.lit(0))
            - F.col("balance"),
        )
    )
    return trading_days.groupBy("symbol").agg(
        F.count("*").alias("days"),
        F.count_if(F.col("position") != 0).alias("active_days"),
        F.count_if(gain > 0).alias("winning_days"),
        (F.sum(gain) / 100).alias("strategy_pct"),
        (F.sum("change") / 100).alias("always_long_pct"),
        (F.max("drawdown") / 100).alias("max_drawdown_pct"),
    )


def _select_open_prices(candles: DataFrame) -> DataFrame:
    return candles.select("symbol", "timestamp", F.col("open").alias("price"))
