"""Tables maintained by streaming jobs.

Each query replays the landed records in three batches. Its streams stop after every batch and resume from
their checkpoints, and the query returns the resulting table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodmarket.feeds import ARRIVAL_ID_COLUMN, POSTS, PRICES
from moodmarket.functions.market import PRICE_COLUMNS
from moodmarket.operators.refine import (
    enrich_posts,
    project_posts,
    project_prices,
    tag_symbol,
)
from moodmarket.parallel import run_in_parallel
from moodmarket.plans.backfill import Backfill
from moodmarket.queries.periods import AUGUST, JULY
from moodmarket.settings import FACT_CUTOFF
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.replay import RecordReplay, bucket_number
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming import views
from moodmarket.streaming.alerts import alerts_job
from moodmarket.streaming.bursts import mention_bursts_job
from moodmarket.streaming.checked import Transform
from moodmarket.streaming.daily import DAILY_PRICES, DAILY_SENTIMENT
from moodmarket.streaming.prices_at_posts import prices_at_posts_job


def stream_dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candles, keeping the row from the earliest monthly `delivery` however late duplicates arrive."""
    boundaries = [JULY, AUGUST]
    backfill = Backfill(Warehouse.scratch(spark))
    delivery = bucket_number("landed_at", boundaries).alias("delivery")
    replay = RecordReplay(
        Inputs(spark, data_dir).records(PRICES), "landed_at", boundaries
    )
    table = backfill.add(
        PRICES,
        replay,
        lambda raw: raw.select(
            *PRICES.key, delivery, ARRIVAL_ID_COLUMN, *PRICE_COLUMNS
        ),
    )
    backfill.run()
    return table.read()


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sentiment counts from the post stream."""
    inputs = Inputs(spark, data_dir)
    backfill = Backfill(Warehouse.scratch(spark))
    return backfill.fill(
        DAILY_SENTIMENT.job(backfill.warehouse, _stream_silver_posts(backfill, inputs))
    )


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily prices from a stream of out-of-order candles."""
    inputs = Inputs(spark, data_dir)
    backfill = Backfill(Warehouse.scratch(spark))
    return backfill.fill(
        DAILY_PRICES.job(backfill.warehouse, _stream_silver_prices(backfill, inputs))
    )


def stream_live_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fact table from both the post and candle streams."""
    inputs = Inputs(spark, data_dir)
    backfill = Backfill(Warehouse.scratch(spark))
    posts, candles = run_in_parallel(
        spark,
        *[
            partial(build, backfill, inputs)
            for build in (_stream_silver_posts, _stream_silver_prices)
        ]
    )
    return backfill.fill(
        views.live_fact_job(backfill.warehouse, posts, candles, FACT_CUTOFF)
    )


def stream_sliding_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and net mentions per asset over 24-hour windows that slide every six hours."""
    inputs = Inputs(spark, data_dir)
    backfill = Backfill(Warehouse.scratch(spark))
    return backfill.fill(
        views.sliding_mentions_job(
            backfill.warehouse, _stream_silver_posts(backfill, inputs)
        )
    )


def stream_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per asset and day, when one polarity reaches five posts and three times the opposite count."""
    inputs = Inputs(spark, data_dir)
    backfill = Backfill(Warehouse.scratch(spark))
    return backfill.fill(
        alerts_job(backfill.warehouse, _stream_silver_posts(backfill, inputs))
    )


def stream_mention_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more posts per asset with no gap over 30 minutes, updating them for late posts."""
    inputs = Inputs(spark, data_dir)
    backfill = Backfill(Warehouse.scratch(spark))
    return backfill.fill(
        mention_bursts_job(backfill.warehouse, _stream_tagged_posts(backfill, inputs))
    )


def stream_price_at_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each post to its asset's latest open in the prior four hours, including late-arriving candles."""
    inputs = Inputs(spark, data_dir)
    backfill = Backfill(Warehouse.scratch(spark))
    posts, candles = run_in_parallel(
        spark,
        *[
            partial(build, backfill, inputs)
            for build in (_stream_tagged_posts, _stream_silver_prices)
        ]
    )
    matches = backfill.fill(prices_at_posts_job(backfill.warehouse, posts, candles))
    return matches.withColumnRenamed("created_ts", "created_utc")


def stream_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record pass and fail counts for the bronze post rules per landing run while the stream runs."""
    inputs = Inputs(spark, data_dir)
    backfill = Backfill(Warehouse.scratch(spark))
    bronze = _posts(
        backfill, inputs, partial(project_posts, also=["landed_at"]), layer="bronze"
    )
    return backfill.fill(
        views.run_metrics_job(backfill.warehouse, bronze, POSTS.bronze_rules)
    )


def _posts(
    backfill: Backfill, inputs: Inputs, transform: Transform, layer: str = "silver"
) -> DataFrame:
    return backfill.add(
        POSTS, RecordReplay.in_arrival_order(inputs.records(POSTS)), transform, layer
    ).read_stream()


def _stream_silver_posts(backfill: Backfill, inputs: Inputs) -> DataFrame:
    keywords = inputs.keywords
    lexicon = inputs.lexicon
    return _posts(
        backfill,
        inputs,
        lambda raw: enrich_posts(
            project_posts(raw, also=[ARRIVAL_ID_COLUMN]), keywords, lexicon
        ),
    )


def _stream_tagged_posts(backfill: Backfill, inputs: Inputs) -> DataFrame:
    keywords = inputs.keywords
    return _posts(
        backfill,
        inputs,
        lambda raw: tag_symbol(project_posts(raw), keywords).drop("text"),
    )


def _stream_silver_prices(backfill: Backfill, inputs: Inputs) -> DataFrame:
    return backfill.add(
        PRICES, RecordReplay.in_arrival_order(inputs.records(PRICES)), project_prices
    ).read_stream()
