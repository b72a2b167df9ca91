"""Queries for the raw, bronze and silver layers, and end-to-end pipeline runs that build the fact table."""

from pyspark.sql import DataFrame, SparkSession

from moodmarket.analytics.alignment import alignment_rate
from moodmarket.feeds import POSTS, PRICES
from moodmarket.parallel import run_in_parallel
from moodmarket.plans.end_to_end import collect_and_update, update_warehouse
from moodmarket.plans.refine import Refinery
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries.periods import AUGUST
from moodmarket.settings import Settings
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.replay import LandingReplay, RecordReplay
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.checked import rule_totals


def refine_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts through raw, quarantine, bronze and silver, restarting midway, and return the silver table."""
    inputs = Inputs(spark, data_dir)
    return _refine(
        inputs,
        Refinery.for_posts(Warehouse.scratch(spark), inputs.keywords, inputs.lexicon),
    )


def refine_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream candles through raw, quarantine, bronze and silver, restarting midway, and return the silver table."""
    return _refine(
        Inputs(spark, data_dir), Refinery.for_prices(Warehouse.scratch(spark))
    )


def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze posts in one batch, keeping the earliest arrival of each post across overlapping runs."""
    return Snapshot(spark, data_dir).bronze_posts


def dedup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver candles in one batch, keeping the earliest arrival for each symbol and timestamp."""
    return Snapshot(spark, data_dir).silver_prices


def lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver posts in one batch, each with its lexicon score, ticker and sentiment label."""
    return Snapshot(spark, data_dir).silver_posts


def layer_rule_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds through their layers, and return the counts recorded for all 18 data quality rules."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        lambda: _refine(
            inputs, Refinery.for_posts(warehouse, inputs.keywords, inputs.lexicon)
        ),
        lambda: _refine(inputs, Refinery.for_prices(warehouse)),
    )
    return rule_totals(warehouse)


def landing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 14 tables from files landed before August, load the rest incrementally, and return the fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    settings, post_replay, price_replay = run_in_parallel(
        spark,
        lambda: Settings(
            assets=inputs.assets, keywords=inputs.keywords, lexicon=inputs.lexicon
        ),
        lambda: LandingReplay(inputs.lines(POSTS)),
        lambda: LandingReplay(inputs.lines(PRICES)),
    )
    update_warehouse(
        warehouse,
        post_replay.restore(before=AUGUST),
        price_replay.restore(before=AUGUST),
        settings,
    )
    return update_warehouse(
        warehouse, post_replay.restore(), price_replay.restore(), settings
    )


def responses_to_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the stored listings and price responses, and return each asset's alignment rate."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    fact_df = collect_and_update(
        warehouse, inputs.table("listings"), inputs.table("payloads"), inputs.settings
    )
    rates_df = alignment_rate(fact_df, sums=["total_mentions"]).join(
        warehouse.table("dim_symbol"), "symbol", "left"
    )
    return rates_df.select(
        "symbol", "coin_name", "days", "total_mentions", "aligned_days", "alignment_pct"
    )


def _refine(inputs: Inputs, refinery: Refinery) -> DataFrame:
    num_batches = 2 + inputs.size(refinery.feed) // refinery.step_bytes
    replay = RecordReplay.in_arrival_order(inputs.records(refinery.feed), num_batches)
    for _ in replay.deliveries():
        tables = refinery.refine_records(replay.stream)
    return tables.silver.read()
