"""Price history queries, independent of sentiment."""

from pyspark.sql import DataFrame, SparkSession

from moodmarket.analytics import indicators, network, prices
from moodmarket.operators import running
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries.periods import MID_AUGUST
from moodmarket.sources.inputs import Inputs


def running_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle with its running daily open and latest known close."""
    return running.running_open_close(Snapshot(spark, data_dir).silver_prices)


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample candles into daily, weekly and monthly bars for price charts."""
    return prices.resample(Snapshot(spark, data_dir).silver_prices)


def candle_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's price history over every supported lookback window, as of mid-August."""
    return prices.summarize_lookbacks(
        Snapshot(spark, data_dir).silver_prices, MID_AUGUST
    )


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period exponential moving averages and 14-period relative strength index per candle."""
    return indicators.technical_indicators(Snapshot(spark, data_dir).silver_prices)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each symbol's candle returns, to identify extreme moves."""
    return prices.compute_return_quantiles(Snapshot(spark, data_dir).silver_prices)


def asset_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily returns for each pair of tracked assets with at least 20 dates in common."""
    snapshot = Snapshot(spark, data_dir)
    return prices.return_correlations(snapshot.daily_prices, snapshot.table("assets"))


def comoving_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracked assets into connected components of the return correlation graph."""
    return network.find_correlated_groups(
        asset_return_correlation(spark, data_dir),
        Inputs(spark, data_dir).table("assets"),
    )
