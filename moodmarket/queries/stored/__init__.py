"""Operations on a persisted warehouse: repairs, erasure, compaction, custom rules, reports, catalog and history."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.catalog import FACT_TABLE
from moodmarket.feeds import ARRIVAL_ID_COLUMN, FEEDS, POSTS, PRICES
from moodmarket.functions.literals import create_literal_df
from moodmarket.functions.text import MatchMode
from moodmarket.models.plugin import make_python_labeler, make_term_vote_model
from moodmarket.operators import history
from moodmarket.operators.listings import union_feeds
from moodmarket.operators.quality import Action, Rule
from moodmarket.operators.refine import (
    enrich_posts,
    deduplicate_by_arrival,
    deduplicate_mentions,
    project_posts,
    score_posts,
    tag_symbol,
)
from moodmarket.parallel import run_in_parallel
from moodmarket.plans import repair, reports
from moodmarket.plans.compaction import LAYER_TABLES, compact_tables
from moodmarket.plans.corrections import merge_corrections
from moodmarket.plans.end_to_end import update_warehouse
from moodmarket.plans.learning import label_new_posts
from moodmarket.plans.publish import publish_dimensions, publish_gold
from moodmarket.plans.refine import Refinery
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries.periods import AUGUST, JULY, JUNE
from moodmarket.queries.revisions import RESCORED_DAYS
from moodmarket.settings import CALENDAR, Settings
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.replay import LandingReplay, RecordReplay
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.alerts import VOTE_COLUMNS, alerts_job
from moodmarket.streaming.bursts import mention_bursts_job
from moodmarket.streaming.checked import input_totals
from moodmarket.streaming.daily import DAILY_SENTIMENT
from moodmarket.streaming.dedup import dedup_job
from moodmarket.streaming.prices_at_posts import prices_at_posts_job
from moodmarket.streaming.views import live_fact_job

CALLER_HINTS = {POSTS.name: {"upvotes": "string"}}
CALLER_RULES = {
    "raw_posts": [
        Rule("votes_shown", "upvotes IS NULL OR upvotes != 'hidden'", Action.DROP)
    ],
    "bronze_posts": [Rule("not_removed", "text != '[removed]'", Action.DROP)],
    "raw_prices": [Rule("positive_prices", "open > 0 AND close > 0", Action.DROP)],
    "bronze_prices": [Rule("ordered_range", "high >= low", Action.KEEP)],
    "silver_prices": [Rule("positive_open", "open > 0", Action.FAIL)],
}


def repair_published_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after each `stage`: pre-August load, candle repair with July relabeling, and update."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    settings = Settings(keywords=inputs.keywords, lexicon=inputs.lexicon)
    replays = _replays(inputs, [AUGUST])
    batches = zip(*[replay.deliveries() for replay in replays], strict=True)

    def load_next_batch() -> None:
        next(batches)
        update_warehouse(warehouse, *[replay.stream for replay in replays], settings)

    def apply_repairs() -> None:
        whole_word_scorer = partial(
            score_posts, lexicon=settings.lexicon, match=MatchMode.WORD
        )
        repair.repair_candles(warehouse, settings.cutoff)
        repair.relabel_posts(
            warehouse, *RESCORED_DAYS, whole_word_scorer, settings.cutoff
        )

    stage_dfs = []
    for stage, step in (
        ("built", load_next_batch),
        ("repaired", apply_repairs),
        ("updated", load_next_batch),
    ):
        step()
        stage_dfs.append(
            warehouse.table(FACT_TABLE).select(F.lit(stage).alias("stage"), "*")
        )
    return union_feeds(*stage_dfs)


def erase_removed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase removed posts after each of two batches, then count each layer's remaining rows per symbol and day."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refinery = Refinery.for_posts(warehouse, inputs.keywords, inputs.lexicon)
    replay = RecordReplay(inputs.records(POSTS), "landed_at", [AUGUST])
    for _ in replay.deliveries():
        DAILY_SENTIMENT.job(
            warehouse, refinery.refine_records(replay.stream).silver.read_stream()
        ).catch_up()
        repair.erase_removed_posts(warehouse)
    layers = {
        "raw_rows": project_posts(warehouse.table("raw_posts")),
        "quarantined_rows": project_posts(warehouse.table("quarantine_posts")),
        "bronze_rows": warehouse.table("bronze_posts"),
        "silver_rows": warehouse.table("silver_posts"),
    }
    unioned_df = union_feeds(
        *[posts.withColumn(column, F.lit(1)) for column, posts in layers.items()]
    )
    by_keyword = unioned_df.groupBy(
        "keyword", F.col("event_date_reddit").alias("event_date")
    )
    counts = tag_symbol(
        by_keyword.agg(*[F.count(column).alias(column) for column in layers]),
        inputs.keywords,
    )
    daily_counts = counts.groupBy("symbol", "event_date").agg(
        *[F.sum(column).alias(column) for column in layers]
    )
    return daily_counts.join(
        warehouse.table("daily_sentiment"), ["symbol", "event_date"], "left"
    ).fillna(0)


def compact_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all layers while a batch has only reached raw, resume, and report row and file counts per table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refineries = Refinery.for_posts(
        warehouse, inputs.keywords, inputs.lexicon
    ), Refinery.for_prices(warehouse)
    replays = _replays(inputs, [JUNE, JULY, AUGUST])
    batches = zip(*[replay.deliveries() for replay in replays], strict=True)

    def load_next_batch(step: Callable[[Refinery, DataFrame], object]) -> None:
        next(batches)
        streams = (replay.stream for replay in replays)
        run_in_parallel(
            spark,
            *[partial(step, *pair) for pair in zip(refineries, streams, strict=True)],
        )

    def count_rows_and_files() -> tuple[list[int], list[int]]:
        tables = [warehouse.table(name) for name in LAYER_TABLES]
        return run_in_parallel(spark, *[table.count for table in tables]), [
            len(table.inputFiles()) for table in tables
        ]

    for step in (Refinery.refine_records, Refinery.refine_records, Refinery.store_raw):
        load_next_batch(step)
    rows_before, files_before = count_rows_and_files()
    compact_tables(warehouse)
    rows_after, files_after = count_rows_and_files()
    load_next_batch(Refinery.refine_records)
    stats = zip(
        LAYER_TABLES,
        rows_before,
        rows_after,
        files_before,
        files_after,
        count_rows_and_files()[0],
        strict=True,
    )
    count_cols = [
        "rows_before",
        "rows_after",
        "files_before",
        "files_after",
        "rows_final",
    ]
    stats_df = create_literal_df(
        spark,
        stats,
        ", ".join(
            ["table_name string", *(f"{column} bigint" for column in count_cols)]
        ),
    )
    name_cols = [
        F.substring_index("table_name", "_", index).alias(name)
        for name, index in (("feed", -1), ("layer", 1))
    ]
    return (
        stats_df.join(input_totals(warehouse), "table_name", "left")
        .fillna(0)
        .select(*name_cols, *count_cols, "rows_read")
    )


def warehouse_with_caller_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and update the warehouse from landing files with custom rules and a schema hint; return the fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    settings = Settings(
        assets=inputs.assets, keywords=inputs.keywords, lexicon=inputs.lexicon
    )
    replays = run_in_parallel(
        spark, *[partial(LandingReplay, inputs.lines(feed)) for feed in FEEDS]
    )
    for end in (AUGUST, None):
        roots = [replay.restore(before=end) for replay in replays]
        fact = update_warehouse(
            warehouse, *roots, settings, rules=CALLER_RULES, hints=CALLER_HINTS
        )
    return fact


def report_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, then write and return the executive report using only the published tables."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        lambda: publish_gold(
            warehouse, snapshot.mentions, snapshot.silver_prices, snapshot.cutoff
        ),
        lambda: publish_dimensions(warehouse, snapshot.table("assets"), *CALENDAR),
    )
    return reports.write_report(
        Warehouse(spark, warehouse.root.path, warehouse.namespace), "executive"
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and star schema, run six more jobs in the same warehouse, and list its catalog tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    settings = Settings(
        assets=inputs.assets, keywords=inputs.keywords, lexicon=inputs.lexicon
    )
    labeler = make_python_labeler(make_term_vote_model(settings.lexicon))
    update_warehouse(warehouse, *map(inputs.record_stream, FEEDS), settings)
    raw_posts, posts, candles = (
        warehouse.stored_table(name).read_stream()
        for name in ("raw_posts", "silver_posts", "silver_prices")
    )

    def raise_alerts() -> None:
        # Alerts depend on arrival order, which silver does not preserve. Label first to avoid shuffling titles.
        labeled = enrich_posts(
            project_posts(raw_posts, also=[ARRIVAL_ID_COLUMN]),
            settings.keywords,
            settings.lexicon,
        )
        votes_job = dedup_job(
            warehouse, "alert_votes", labeled.select(*VOTE_COLUMNS), POSTS.key
        )
        votes_job.catch_up()
        alerts_job(warehouse, votes_job.table.read_stream()).catch_up()

    run_in_parallel(
        spark,
        live_fact_job(warehouse, posts, candles, settings.cutoff).catch_up,
        mention_bursts_job(warehouse, posts).catch_up,
        prices_at_posts_job(warehouse, posts, candles).catch_up,
        raise_alerts,
        partial(merge_corrections, warehouse, warehouse.table("raw_prices")),
        partial(label_new_posts, warehouse, warehouse.table("bronze_posts"), labeler),
    )
    return reports.list_tables(warehouse)


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each fact row, to reproduce what a dashboard showed on any past day."""
    snapshot = Snapshot(spark, data_dir)
    posts = deduplicate_mentions(
        snapshot.records(POSTS), snapshot.keywords, snapshot.lexicon, also=["landed_at"]
    )
    versions = history.fact_history(
        posts, deduplicate_by_arrival(snapshot.records(PRICES), PRICES), snapshot.cutoff
    )
    return Warehouse.scratch(spark).publish("fact_history", versions)


def _replays(inputs: Inputs, boundaries: list[datetime]) -> list[RecordReplay]:
    tasks = [
        partial(RecordReplay, inputs.records(feed), "landed_at", boundaries)
        for feed in FEEDS
    ]
    return run_in_parallel(inputs.spark, *tasks)
