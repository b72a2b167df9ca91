"""Scheduler entry points that load the warehouse from landing areas or from stored responses."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.feeds import FEEDS, POSTS, PRICES
from moodmarket.operators.listings import POSTS_PER_CHANNEL, union_feeds
from moodmarket.operators.quality import Rule
from moodmarket.operators.refine import Labeler
from moodmarket.operators.responses import DEFAULT_LOOKBACK
from moodmarket.parallel import run_in_parallel
from moodmarket.plans.collect import collect_posts, collect_prices
from moodmarket.plans.publish import publish_dimensions, publish_fact
from moodmarket.plans.refine import Refinery
from moodmarket.settings import Settings
from moodmarket.sources.inputs import assets_table
from moodmarket.sources.landing import filter_unlanded_runs
from moodmarket.sources.location import materialize_to_parquet
from moodmarket.sources.tables import BACKLOG_BYTES
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.daily import DAILY_PRICES, DAILY_SENTIMENT, DailyTableSpec

log = logging.getLogger(__name__)


def update_warehouse(
    warehouse: Warehouse,
    posts: str | DataFrame,
    prices: str | DataFrame,
    settings: Settings,
    labeler: Labeler | None = None,
    rules: Mapping[str, Sequence[Rule]] | None = None,
    hints: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Create or update all fourteen tables from the two feeds and return the fact table.

    Each feed is a landing area's root path or a stream of typed records in arrival order. `rules` adds custom data
    quality rules to tables such as 'raw_posts' or 'silver_prices'. `hints` sets SQL types for fields in the 'posts' or
    'prices' landing files. Violating a critical rule raises `RuleViolation` and leaves the fact table unchanged.

    Processing is incremental through the daily tables: only new files and rows are read. The fact table is rebuilt
    from the daily tables, which hold one row per symbol and day.
    """
    rules, hints = rules or {}, hints or {}
    if unknown := set(rules).difference(*(feed.rules_by_table() for feed in FEEDS)):
        raise ValueError(
            f"rules can only be added to raw, bronze and silver tables, not to {sorted(unknown)}"
        )
    if unknown := set(hints).difference(feed.name for feed in FEEDS):
        raise ValueError(f"there are no such feeds as {sorted(unknown)}")

    def update_feed(
        refinery: Refinery, source: str | DataFrame, daily_spec: DailyTableSpec
    ) -> None:
        tables = (
            refinery.refine_records(source)
            if isinstance(source, DataFrame)
            else refinery.refine_landing(source)
        )
        daily_spec.job(warehouse, tables.silver.read_stream(BACKLOG_BYTES)).catch_up()

    feed_options = {
        feed.name: {"rules": rules, "hints": hints.get(feed.name, {})} for feed in FEEDS
    }
    post_refinery = Refinery.for_posts(
        warehouse,
        settings.keywords,
        settings.lexicon,
        labeler,
        **feed_options[POSTS.name],
    )
    run_in_parallel(
        warehouse.spark,
        lambda: update_feed(post_refinery, posts, DAILY_SENTIMENT),
        lambda: update_feed(
            Refinery.for_prices(warehouse, **feed_options[PRICES.name]),
            prices,
            DAILY_PRICES,
        ),
        lambda: publish_dimensions(
            warehouse,
            assets_table(warehouse.spark, settings.assets),
            *settings.calendar,
        ),
    )
    return publish_fact(warehouse, settings.cutoff)


def collect_and_update(
    warehouse: Warehouse,
    listings: DataFrame,
    responses: DataFrame,
    settings: Settings,
    limit: int = POSTS_PER_CHANNEL,
    days: int | str = DEFAULT_LOOKBACK,
    **options: Any,
) -> DataFrame:
    """Land both feeds in the warehouse directory, run `update_warehouse` with `options`, and return the fact table.

    Already landed runs are skipped to keep restarts idempotent: landing them again would create new files, which
    the raw layer would ingest as duplicates. Late-arriving responses for those runs are therefore not collected;
    they are logged and counted in the `unlanded_rows` table.
    """
    post_landing, price_landing = (
        warehouse.folder("landing", feed.name).path for feed in FEEDS
    )

    def land_posts() -> DataFrame:
        new_listings, missed_counts = _split_by_landing_status(
            warehouse, POSTS.name, listings, post_landing
        )
        collect_posts(
            new_listings, post_landing, settings.channels, settings.keywords, limit
        )
        return missed_counts

    def land_prices() -> DataFrame:
        new_responses, missed_counts = _split_by_landing_status(
            warehouse, PRICES.name, responses, price_landing
        )
        collect_prices(
            new_responses,
            price_landing,
            assets_table(warehouse.spark, settings.assets),
            days,
        )
        return missed_counts

    unlanded = union_feeds(*run_in_parallel(warehouse.spark, land_posts, land_prices))
    if run_count := unlanded.count():
        warehouse.publish("unlanded_rows", unlanded)
        log.warning(
            "%d runs gained rows after they had landed; the table unlanded_rows lists them",
            run_count,
        )
    return update_warehouse(warehouse, post_landing, price_landing, settings, **options)


def _split_by_landing_status(
    warehouse: Warehouse, feed: str, source_df: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of runs not yet landed, and the late-arriving row count (`missed_rows`) per landed run."""
    row_counts = materialize_to_parquet(source_df.groupBy("fetched_at").count())
    new_runs = filter_unlanded_runs(row_counts, root, "fetched_at")
    run_log = warehouse.append_table(f"runs_{feed}", row_counts.schema)
    run_log.append(new_runs)
    landed_counts = (
        run_log.read().groupBy("fetched_at").agg(F.max("count").alias("landed"))
    )
    missed_counts = row_counts.join(landed_counts, "fetched_at").select(
        F.lit(feed).alias("feed"),
        "fetched_at",
        (F.col("count") - F.col("landed")).alias("missed_rows"),
    )
    # Use a literal for the earliest new run's timestamp so predicate pushdown can skip files from earlier runs.
    first_run_ts = F.timestamp_micros(
        F.lit(new_runs.agg(F.unix_micros(F.min("fetched_at"))).first()[0]).cast(
            "bigint"
        )
    )
    recent_rows = source_df.filter(F.col("fetched_at") >= first_run_ts)
    return filter_unlanded_runs(recent_rows, root, "fetched_at"), missed_counts.filter(
        "missed_rows > 0"
    )
