"""Incremental maintenance of the two daily aggregate tables from their silver streams.

The target table is the only state. Each micro-batch is aggregated by day and merged with the existing rows of the
affected monthly partitions, so a day recomputed by a repair keeps its corrections when more rows arrive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmarket.functions.literals import create_literal_df
from moodmarket.functions.market import earliest_non_null, latest
from moodmarket.functions.sentiment import MENTION_COLUMNS
from moodmarket.functions.time import DAY, time_bucket_index, utc_date
from moodmarket.operators import gold
from moodmarket.sources.tables import DatedTable
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.job import StreamJob, foreach_batch_job, cached


@dataclass(frozen=True)
class DailyTableSpec:
    """Definition of a daily aggregate table.

    `summarize` aggregates silver rows by the date of their `time` column, and `combine` merges partial aggregates
    that share a key. Columns prefixed with an underscore are used only for merging and are hidden from readers.
    """

    name: str
    time: str
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def job(self, warehouse: Warehouse, silver_df: DataFrame) -> StreamJob:
        """Build a job that adds each silver row to its daily aggregate exactly once, however late it arrives."""
        table = self._table(warehouse, silver_df)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(self.summarize(batch_df)) as new_df:
                table.revise(
                    table.partitions_of(new_df),
                    lambda df: self.combine(df.unionByName(new_df)),
                    batch_id,
                )

        public_schema = StructType(
            [field for field in table.schema if not field.name.startswith("_")]
        )
        return foreach_batch_job(
            warehouse,
            self.name,
            silver_df,
            write_batch,
            replace(table, schema=public_schema),
        )

    def recompute(
        self, warehouse: Warehouse, silver_df: DataFrame, days: Sequence[int]
    ) -> None:
        """Recompute the given epoch days from the silver table. The streaming job must have caught up first."""
        table = self._table(warehouse, silver_df)
        start, end = (
            F.timestamp_seconds(F.lit(day * DAY.total_seconds()))
            for day in (min(days), max(days) + 1)
        )
        in_target_days = F.col(self.time).between(start, end) & time_bucket_index(
            self.time, DAY
        ).isin(days)
        new_df = self.summarize(silver_df.filter(in_target_days))
        is_unaffected = ~F.unix_date("event_date").isin(days)
        dates = create_literal_df(warehouse.spark, zip(days), "day int").selectExpr(
            "date_from_unix_date(day) event_date"
        )
        table.revise(
            table.partitions_of(dates),
            lambda df: df.filter(is_unaffected).unionByName(new_df),
        )
        warehouse.spark.catalog.refreshTable(warehouse.qualified(self.name))

    def _table(self, warehouse: Warehouse, silver_df: DataFrame) -> DatedTable:
        return warehouse.dated_table(
            self.name, self.summarize(silver_df).schema, F.trunc("event_date", "month")
        )


def _combine_mentions(days: DataFrame) -> DataFrame:
    return days.groupBy(*gold.DAY_KEY).agg(
        *[F.sum(column).alias(column) for column in MENTION_COLUMNS]
    )


def _combine_prices(days: DataFrame) -> DataFrame:
    combined = days.groupBy(*gold.DAY_KEY).agg(
        earliest_non_null("open_price", "_open_ts").alias("open_price"),
        latest("close_price", "_close_ts").alias("close_price"),
        F.min("_open_ts").alias("_open_ts"),
        F.max("_close_ts").alias("_close_ts"),
    )
    return gold.with_price_change(combined)


def _summarize_prices(candles: DataFrame) -> DataFrame:
    price_cols = [F.col(name).alias(f"{name}_price") for name in ("open", "close")]
    ts_cols = [
        F.when(F.isnotnull(name), F.col("timestamp")).alias(f"_{name}_ts")
        for name in ("open", "close")
    ]
    return _combine_prices(
        candles.select(
            "symbol", utc_date("timestamp").alias("event_date"), *price_cols, *ts_cols
        )
    )


DAILY_SENTIMENT = DailyTableSpec(
    "daily_sentiment", "created_ts", gold.daily_sentiment, _combine_mentions
)
DAILY_PRICES = DailyTableSpec(
    "daily_prices", "timestamp", _summarize_prices, _combine_prices
)
