"""Silver and gold tables partitioned by date and maintained by batch merges, so that any day can be revised.

The streaming layers permanently keep the first record they process for each key. Use this store instead when batches
may arrive out of order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from moodmarket.feeds import ARRIVAL_ID_COLUMN, POSTS, PRICES, Feed
from moodmarket.functions.literals import create_literal_df
from moodmarket.functions.time import utc_date
from moodmarket.operators import gold
from moodmarket.operators.bounded import collect_bounded
from moodmarket.operators.refine import (
    Labeler,
    enrich_posts,
    deduplicate_by_arrival,
    project_posts,
    project_prices,
    to_raw,
)
from moodmarket.parallel import run_in_parallel
from moodmarket.settings import Settings
from moodmarket.sources.location import materialize_to_parquet
from moodmarket.sources.tables import MAX_PARTITIONS
from moodmarket.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SilverChangeSet:
    """The changes that a batch makes to a silver table.

    `winners` holds the rows to upsert: those with a new key, and those that replace a stored row because they arrived
    earlier. For replacements, `displaced_day` is the stored row's date, which for a post may differ from the new row's.
    """

    winners: DataFrame
    days: set[date]
    displaced_days: set[date]


class PartitionedFeedTables:
    """One feed's `silver` table and its `daily` aggregate table."""

    def __init__(
        self,
        warehouse: Warehouse,
        feed: Feed,
        to_silver: Callable[[DataFrame, Sequence[str]], DataFrame],
        day: Column,
        summarize: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._feed = feed
        self._to_silver = to_silver
        self._summarize = summarize
        empty_df = create_literal_df(
            warehouse.spark,
            [],
            StructType([*feed.record, StructField(ARRIVAL_ID_COLUMN, LongType())]),
        )
        empty_silver_df = to_silver(to_raw(empty_df, feed), [ARRIVAL_ID_COLUMN])
        table_names = f"silver_{feed.name}_by_day", f"daily_{feed.name}_by_day"
        self.silver = warehouse.dated_table(table_names[0], empty_silver_df.schema, day)
        self.daily = warehouse.dated_table(
            table_names[1], summarize(empty_silver_df).schema, F.col("event_date")
        )
        self.tables = dict(zip(table_names, (self.silver, self.daily), strict=True))

    def change_from(self, batch_df: DataFrame) -> SilverChangeSet:
        """Compare a batch of landed records with the stored keys and return the change set without applying it."""
        self.silver.finish_revision()
        feed, candidate_days = self._feed, None
        if feed.time_field in feed.key:
            # The key includes the event time, so duplicates share a date and other partitions can be pruned.
            candidate_days = self.silver.partitions_of(
                self._to_silver(to_raw(batch_df, feed), [])
            )
        stored_keys_df = self.silver.read(candidate_days).select(
            *feed.key,
            F.col(ARRIVAL_ID_COLUMN).alias("stored_arrival"),
            self.silver.partition.alias("displaced_day"),
        )
        # Semi-join first, so that a small batch can be broadcast instead of shuffling all stored keys.
        matched_keys_df = stored_keys_df.join(batch_df, list(feed.key), "left_semi")
        joined_df = deduplicate_by_arrival(batch_df, feed).join(
            matched_keys_df, list(feed.key), "left"
        )
        changed_df = joined_df.filter(
            F.isnull("stored_arrival")
            | (F.col(ARRIVAL_ID_COLUMN) < F.col("stored_arrival"))
        )
        upserts_df = materialize_to_parquet(
            self._to_silver(changed_df, [ARRIVAL_ID_COLUMN, "displaced_day"])
        )
        day_pairs_df = upserts_df.select(
            self.silver.partition, "displaced_day"
        ).distinct()
        day_pairs = collect_bounded(day_pairs_df, MAX_PARTITIONS, "pairs of dates")
        displaced_days = {
            displaced_day for _, displaced_day in day_pairs if displaced_day
        }
        return SilverChangeSet(
            upserts_df, {day for day, _ in day_pairs} | displaced_days, displaced_days
        )

    def update_daily(self, changes: SilverChangeSet) -> None:
        """Recompute the aggregates for the affected days from the silver rows with the pending changes applied."""
        if changes.days:
            retained_df = self._survivors(changes, self.silver.read(changes.days))
            self.daily.replace(
                self._summarize(
                    retained_df.unionByName(changes.winners.drop("displaced_day"))
                ),
                changes.days,
            )

    def update_silver(self, changes: SilverChangeSet) -> None:
        """Delete the replaced rows and append the upserts. Partitions with only inserts are not rewritten."""
        self.silver.revise(changes.displaced_days, partial(self._survivors, changes))
        if changes.days:
            self.silver.append(changes.winners)

    def _survivors(self, changes: SilverChangeSet, stored_df: DataFrame) -> DataFrame:
        if not changes.displaced_days:
            return stored_df
        return stored_df.join(
            changes.winners.filter(F.isnotnull("displaced_day")),
            list(self._feed.key),
            "left_anti",
        )


class RevisableStore:
    """The silver and daily tables for `posts` and `prices`, plus the `fact` table, all partitioned by date."""

    def __init__(self, warehouse: Warehouse, settings: Settings) -> None:
        def to_silver_posts(
            raw_df: DataFrame, extra_columns: Sequence[str]
        ) -> DataFrame:
            return enrich_posts(
                project_posts(raw_df, extra_columns),
                settings.keywords,
                settings.lexicon,
            )

        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._cutoff = settings.cutoff
        self.posts = PartitionedFeedTables(
            warehouse,
            POSTS,
            to_silver_posts,
            F.col("event_date_reddit"),
            gold.daily_sentiment,
        )
        self.prices = PartitionedFeedTables(
            warehouse, PRICES, project_prices, utc_date("timestamp"), gold.daily_prices
        )
        schema = self._fact_of(set()).schema
        self.fact = warehouse.dated_table("fact_by_day", schema, F.col("event_date"))

    def merge(
        self, posts: DataFrame | None = None, candles: DataFrame | None = None
    ) -> set[date]:
        """Upsert landed records, recompute the affected days, and return those days.

        The record with the lowest `arrival_id` is kept for each key, regardless of batch order. Gold is written before
        silver so that retries are safe: an interrupted merge still detects its rows as new, and repeating a completed
        merge is a no-op.
        """

        def prepare_merge(
            tables: PartitionedFeedTables, df: DataFrame
        ) -> tuple[PartitionedFeedTables, SilverChangeSet]:
            changes = tables.change_from(df)
            tables.update_daily(changes)
            return tables, changes

        batches = [
            (tables, df)
            for tables, df in ((self.posts, posts), (self.prices, candles))
            if df is not None
        ]
        feed_changes = run_in_parallel(
            self._spark, *[partial(prepare_merge, tables, df) for tables, df in batches]
        )
        affected_days = {day for _, changes in feed_changes for day in changes.days}
        self._update_fact(affected_days)
        run_in_parallel(
            self._spark,
            *[
                partial(tables.update_silver, changes)
                for tables, changes in feed_changes
            ],
        )
        self._register()
        return affected_days

    def relabel(self, first_day: date, last_day: date, labeler: Labeler) -> None:
        """Apply `labeler` to the stored posts in an inclusive date range, and refresh its daily counts and fact rows."""
        silver = self.posts.silver
        silver.finish_revision()
        if days := {
            day for day in silver.stored_partitions() if first_day <= day <= last_day
        }:
            silver.revise(days, labeler)
            self.posts.daily.replace(gold.daily_sentiment(silver.read(days)))
            self._update_fact(days)
            self._register()

    def _register(self) -> None:
        for name, table in {
            **self.posts.tables,
            **self.prices.tables,
            "fact_by_day": self.fact,
        }.items():
            self._warehouse.register(name, table)

    def _update_fact(self, days: set[date]) -> None:
        if days_with_prices := days & self.prices.daily.stored_partitions():
            self.fact.replace(self._fact_of(days_with_prices))

    def _fact_of(self, days: set[date]) -> DataFrame:
        return gold.sentiment_price_fact(
            self.prices.daily.read(days), self.posts.daily.read(days), self._cutoff
        )
