"""Incrementally update a feed's raw, quarantine, bronze and silver tables.

Each call processes the data that arrived since the previous call and then returns, so it can be scheduled.
Rerunning after an interruption at any point neither loses nor duplicates rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from moodmarket.feeds import ARRIVAL_ID_COLUMN, POSTS, PRICES, Feed
from moodmarket.operators.quality import Rule
from moodmarket.operators.refine import (
    Labeler,
    enrich_posts,
    project_posts,
    project_prices,
)
from moodmarket.parallel import run_in_parallel
from moodmarket.settings import Keywords, Lexicon
from moodmarket.sources.tables import BACKLOG_BYTES, AppendTable
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming import layers
from moodmarket.streaming.checked import Transform, unchanged


@dataclass(frozen=True)
class FeedTables:
    """The four stored tables of one feed."""

    raw: AppendTable
    quarantine: AppendTable
    bronze: AppendTable
    silver: AppendTable


@dataclass(frozen=True)
class Refinery:
    """The raw-to-silver pipeline for one feed in a warehouse.

    `project` selects the bronze columns and `enrich` builds silver. Custom `rules` and schema `hints` are passed to
    `Feed.extended`. A backlog is committed in batches of about `step_bytes`; batch size does not affect the results.
    """

    warehouse: Warehouse
    feed: Feed
    project: Transform
    enrich: Transform = unchanged
    rules: Mapping[str, Sequence[Rule]] = field(default_factory=dict)
    hints: Mapping[str, str] = field(default_factory=dict)
    step_bytes: int = BACKLOG_BYTES

    @classmethod
    def for_posts(
        cls,
        warehouse: Warehouse,
        keywords: Keywords,
        lexicon: Lexicon,
        labeler: Labeler | None = None,
        **options: Any,
    ) -> "Refinery":
        """Create the posts pipeline. Silver adds the lexicon score, symbol and label (from the lexicon by default)."""
        enrich = partial(
            enrich_posts, keywords=keywords, lexicon=lexicon, labeler=labeler
        )
        return cls(warehouse, POSTS, project_posts, enrich, **options)

    @classmethod
    def for_prices(cls, warehouse: Warehouse, **options: Any) -> "Refinery":
        """Create the prices pipeline."""
        return cls(warehouse, PRICES, project_prices, **options)

    def refine_records(self, records: DataFrame) -> FeedTables:
        """Ingest a stream of typed records that arrive in `arrival_id` order."""
        return self._refine(
            layers.stage_records(self.warehouse, self._extended_feed, records),
            [ARRIVAL_ID_COLUMN],
        )

    def store_raw(self, records: DataFrame) -> None:
        """Ingest a stream of typed records into raw only. Downstream layers catch up on the next pipeline run."""
        raw = layers.stage_records(self.warehouse, self._extended_feed, records)
        for _ in raw.release():
            self.warehouse.register(f"raw_{self.feed.name}", raw)

    def refine_landing(self, root: str) -> FeedTables:
        """Ingest new files from a landing area. New fields propagate to raw and quarantine, but not to bronze."""
        raw = layers.stage_landing(
            self.warehouse, self._extended_feed, root, self.step_bytes
        )
        return self._refine(raw, layers.landing_order(self.feed))

    @property
    def _extended_feed(self) -> Feed:
        return self.feed.extended(self.rules, self.hints)

    def _refine(self, raw: AppendTable, order_cols: Sequence[str]) -> FeedTables:
        warehouse = self.warehouse
        feed = self._extended_feed
        # Quarantine ignores custom bronze rules, because they may reference columns missing from raw.
        quarantine_job = layers.quarantine_job(warehouse, self.feed, raw)
        bronze_job = layers.bronze_job(warehouse, feed, raw, order_cols, self.project)
        silver_job = layers.silver_job(warehouse, feed, bronze_job.table, self.enrich)

        def deduplicate_and_enrich() -> None:
            bronze_job.catch_up()
            silver_job.catch_up()

        for _ in raw.release(self.step_bytes):
            warehouse.register(f"raw_{feed.name}", raw)
            run_in_parallel(
                warehouse.spark, deduplicate_and_enrich, quarantine_job.catch_up
            )
        return FeedTables(raw, quarantine_job.table, bronze_job.table, silver_job.table)
