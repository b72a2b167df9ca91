"""Dashboard queries for the primary metric, sentiment-price alignment."""

from pyspark.sql import DataFrame, SparkSession

from moodmarket.analytics import alignment, lexicon
from moodmarket.operators.gold import DAY_KEY, daily_sentiment, sentiment_price_fact
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries.gold import star_join

CHARTED_SYMBOL = "BTC"


def alignment_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's share of days with price data on which sentiment matched the price direction."""
    return alignment.alignment_rate(Snapshot(spark, data_dir).fact)


def whole_word_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's alignment with whole-word tagging and scoring, to evaluate switching to that mode."""
    snapshot = Snapshot(spark, data_dir)
    daily_df = daily_sentiment(
        lexicon.label_by_whole_words(
            snapshot.bronze_posts, snapshot.keywords, snapshot.lexicon
        )
    )
    fact_df = sentiment_price_fact(snapshot.recent_prices, daily_df, snapshot.cutoff)
    return alignment.alignment_rate(fact_df, sums=["total_mentions"])


def slice_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mentions and alignment by asset category, calendar attribute and direction, with a grand total."""
    return alignment.slice_fact(star_join(spark, data_dir))


def symbol_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sentiment and prices of `CHARTED_SYMBOL` in date order, for charting."""
    return alignment.get_symbol_series(Snapshot(spark, data_dir).fact, CHARTED_SYMBOL)


def daily_alignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's counts of aligned and divergent symbols, and its most mentioned symbol."""
    return alignment.daily_summary(Snapshot(spark, data_dir).fact)


def channel_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each forum channel's daily sentiment for a symbol matched the price direction."""
    snapshot = Snapshot(spark, data_dir)
    return alignment.channel_alignment(snapshot.mentions, snapshot.recent_prices)


def alignment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive days on which a symbol's sentiment and price were aligned."""
    return alignment.streaks(Snapshot(spark, data_dir).fact)


def sentiment_price_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a symbol's price moved against its sentiment, ranked by strength within each date."""
    return alignment.divergences(Snapshot(spark, data_dir).fact)


def rolling_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing seven-day sentiment, post volume, return, volatility and alignment."""
    signals_df = alignment.rolling_signals(Snapshot(spark, data_dir).fact, days=7)
    return signals_df.select(
        *DAY_KEY, *[column for column in signals_df.columns if column.endswith("_7d")]
    )


def intraday_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment with price movement for each symbol and four-hour window."""
    snapshot = Snapshot(spark, data_dir)
    return alignment.intraday_alignment(snapshot.mentions, snapshot.silver_prices)
