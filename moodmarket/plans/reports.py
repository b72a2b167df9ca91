"""Reports over a stored warehouse. They read gold and dimension tables by name, and never read landing data."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.analytics import alignment, buzz, evidence, prices, returns
from moodmarket.analytics.executive import executive_report
from moodmarket.catalog import FACT_TABLE
from moodmarket.functions.literals import create_literal_df
from moodmarket.operators import dimensions
from moodmarket.operators.listings import union_feeds
from moodmarket.sources.warehouse import Warehouse

_STAR_SCHEMA_TABLES = (FACT_TABLE, "dim_symbol", "dim_date", "dim_sentiment_direction")

# Maps each report name to its function, followed by its input tables in argument order.
REPORTS: dict[str, tuple[Callable[..., DataFrame], *tuple[str, ...]]] = {
    "executive": (
        executive_report,
        FACT_TABLE,
        "daily_sentiment",
        "daily_prices",
        "dim_symbol",
        "dim_sentiment_direction",
    ),
    "alignment_by_symbol": (alignment.alignment_rate, FACT_TABLE),
    "daily_alignment_summary": (alignment.daily_summary, FACT_TABLE),
    "alignment_streaks": (alignment.streaks, FACT_TABLE),
    "sentiment_price_divergence": (alignment.divergences, FACT_TABLE),
    "rolling_signals": (alignment.rolling_signals, FACT_TABLE),
    "star_join": (dimensions.star_join, *_STAR_SCHEMA_TABLES),
    "slice_fact": (
        lambda *tables: alignment.slice_fact(dimensions.star_join(*tables)),
        *_STAR_SCHEMA_TABLES,
    ),
    "sentiment_surges": (buzz.surges, "daily_sentiment"),
    "sentiment_volatility_spikes": (buzz.mood_swings, "daily_sentiment"),
    "sentiment_return_correlation": (evidence.sentiment_return_correlation, FACT_TABLE),
    "lead_lag_correlation": (evidence.lead_lag_correlation, FACT_TABLE),
    "alignment_significance": (evidence.alignment_significance, FACT_TABLE),
    "alignment_bootstrap": (evidence.alignment_bootstrap, FACT_TABLE),
    "signal_backtest": (returns.backtest, FACT_TABLE),
    "asset_return_correlation": (
        prices.return_correlations,
        "daily_prices",
        "dim_symbol",
    ),
}


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build the named report from `REPORTS` as a lazy DataFrame over the stored tables."""
    report_fn, *table_names = REPORTS[name]
    return report_fn(*map(warehouse.table, table_names))


def write_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Write a report to the table `report_<name>`, overwriting any previous version, and return the written data."""
    description = f"The {name.replace('_', ' ')} report, as last written"
    return warehouse.publish(f"report_{name}", report(warehouse, name), description)


def fact_as_of(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the fact table as of the end of a UTC day, using the stored `fact_history`."""
    is_valid_on_day = (F.col("valid_from") <= day) & F.coalesce(
        F.col("valid_to") > day, F.lit(True)
    )
    return (
        warehouse.table("fact_history")
        .filter(is_valid_on_day)
        .drop("valid_from", "valid_to")
    )


def list_tables(warehouse: Warehouse) -> DataFrame:
    """Return the `table_name`, `description` and `row_count` of every warehouse table available through SQL."""
    schema = "table_name string, description string, row_count bigint"
    count_dfs = [
        warehouse.table(name)
        .agg(F.lit(name), F.lit(desc), F.count("*"))
        .toDF("table_name", "description", "row_count")
        for name, desc in warehouse.descriptions().items()
    ]
    return union_feeds(create_literal_df(warehouse.spark, [], schema), *count_dfs)
