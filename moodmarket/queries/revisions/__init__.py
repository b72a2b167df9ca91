"""Updates to historical data: late-arriving rows, corrected candles, repairs and backfills."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.analytics import health
from moodmarket.feeds import POSTS, PRICES
from moodmarket.functions.text import MatchMode
from moodmarket.functions.time import utc_date
from moodmarket.operators.gold import DAY_KEY
from moodmarket.operators.refine import score_posts
from moodmarket.plans.corrections import (
    corrected_prices,
    merge_corrections,
    recover_candles,
)
from moodmarket.plans.revisable import RevisableStore
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries.periods import AUGUST, JULY
from moodmarket.settings import Settings
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.location import materialize_to_parquet
from moodmarket.sources.warehouse import Warehouse

RESCORED_DAYS = (date(2025, 7, 1), date(2025, 7, 31))


def refresh_fact_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table as of August 1, merge all later rows, and return it with each row's `change_type`."""
    inputs = Inputs(spark, data_dir)
    store = _create_empty_store(inputs)
    is_initial_load = F.col("landed_at") < AUGUST
    posts = inputs.records(POSTS)
    candles = inputs.records(PRICES)
    store.merge(posts.filter(is_initial_load), candles.filter(is_initial_load))
    initial_fact = materialize_to_parquet(store.fact.read())
    store.merge(posts.filter(~is_initial_load), candles.filter(~is_initial_load))
    return health.classify_row_changes(initial_fact, store.fact.read(), DAY_KEY)


def rescore_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel stored July posts using whole-word matching and return the refreshed daily counts for all dates."""
    inputs = Inputs(spark, data_dir)
    store = _create_empty_store(inputs)
    store.merge(posts=inputs.records(POSTS))
    store.relabel(
        *RESCORED_DAYS,
        partial(score_posts, lexicon=inputs.lexicon, match=MatchMode.WORD)
    )
    return store.posts.daily.read().withColumn(
        "rescored", F.col("event_date").between(*RESCORED_DAYS)
    )


def upsert_corrected_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candles in three loads, keeping the latest complete version of each, and return the resulting table."""
    candles = Inputs(spark, data_dir).records(PRICES)
    warehouse = Warehouse.scratch(spark)
    landed_at = F.col("landed_at")
    for load_filter in (
        landed_at < JULY,
        (landed_at >= JULY) & (landed_at < AUGUST),
        landed_at >= AUGUST,
    ):
        merge_corrections(warehouse, candles.filter(load_filter))
    return corrected_prices(warehouse).read()


def recover_quarantined_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair silver candles with missing prices from later versions and list both repaired and unrepaired ones."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    silver = warehouse.dated_table(
        "silver_prices_by_day", snapshot.silver_prices.schema, utc_date("timestamp")
    )
    silver.append(snapshot.silver_prices)
    return recover_candles(silver, snapshot.records(PRICES))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose published price change would differ if candle corrections were applied."""
    return health.compute_correction_impact(Inputs(spark, data_dir).records(PRICES))


def _create_empty_store(inputs: Inputs) -> RevisableStore:
    return RevisableStore(
        Warehouse.scratch(inputs.spark),
        Settings(keywords=inputs.keywords, lexicon=inputs.lexicon),
    )
