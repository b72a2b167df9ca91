"""Queries that test the relationship between sentiment and prices: correlations, significance tests and backtests."""

from pyspark.sql import DataFrame, SparkSession

from moodmarket.analytics import buzz, evidence, returns
from moodmarket.plans.snapshot import Snapshot


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily net sentiment and same-day price change for each symbol."""
    return evidence.sentiment_return_correlation(Snapshot(spark, data_dir).fact)


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between sentiment and price change at leads and lags of up to a week."""
    return evidence.lead_lag_correlation(Snapshot(spark, data_dir).fact)


def alignment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each symbol's sentiment-price alignment exceeds chance, correcting for multiple comparisons."""
    return evidence.alignment_significance(Snapshot(spark, data_dir).fact)


def alignment_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each symbol's alignment rate from 2,000 resamples of its days."""
    return evidence.alignment_bootstrap(Snapshot(spark, data_dir).fact)


def market_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each asset's daily return on its sentiment, controlling for the market return."""
    snapshot = Snapshot(spark, data_dir)
    return evidence.fit_market_factor_regression(
        evidence.build_daily_factors(snapshot.fact, snapshot.table("assets"))
    )


def surge_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price changes in the three days before and after a post volume surge, by the surge's sentiment."""
    snapshot = Snapshot(spark, data_dir)
    return returns.run_event_study(
        buzz.surges(snapshot.daily_sentiment), snapshot.daily_prices
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading on the previous day's sentiment against an always-long baseline for each symbol."""
    return returns.backtest(Snapshot(spark, data_dir).fact)


def post_forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its asset's price at posting time and 24 hours later, to evaluate its sentiment signal."""
    snapshot = Snapshot(spark, data_dir)
    return returns.compute_forward_returns(snapshot.mentions, snapshot.silver_prices)
