"""Repair and delete warehouse rows, propagating the changes to downstream tables.

Each job rewrites the files containing affected rows and recomputes their daily aggregates. Later updates build on
the recomputed values. Jobs are idempotent, and rerunning an interrupted job completes it.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.feeds import ARRIVAL_ID_COLUMN, POSTS, PRICES, Feed
from moodmarket.functions.time import DAY, utc_midnight, time_bucket_index
from moodmarket.operators.bounded import collect_bounded
from moodmarket.operators.quality import find_violations
from moodmarket.operators.refine import Labeler
from moodmarket.parallel import run_in_parallel
from moodmarket.plans.corrections import with_donor_prices
from moodmarket.plans.publish import publish_fact
from moodmarket.sources.exchange import FILE_COLUMN
from moodmarket.sources.location import JsonStateLog, materialize_to_parquet
from moodmarket.sources.tables import MAX_PARTITIONS, Table
from moodmarket.sources.updates import remove_rows, update_rows, with_source_file
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.daily import DAILY_PRICES, DAILY_SENTIMENT
from moodmarket.streaming.layers import erased_keys, landing_order

REMOVED_TEXT = "[removed]"


def repair_candles(warehouse: Warehouse, cutoff: date | None) -> DataFrame:
    """Repair silver candles with missing prices from their first complete version in raw, and return the fact table."""
    raw = warehouse.table("raw_prices")
    order_cols = (
        [ARRIVAL_ID_COLUMN]
        if ARRIVAL_ID_COLUMN in raw.columns
        else landing_order(PRICES)
    )

    def find_price_updates(silver: DataFrame) -> DataFrame:
        return with_donor_prices(
            find_violations(silver, PRICES.bronze_rules), raw, order_cols
        ).filter(F.isnotnull("donor"))

    _update_silver(warehouse, PRICES, find_price_updates, update_rows)
    return publish_fact(warehouse, cutoff)


def relabel_posts(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    labeler: Labeler,
    cutoff: date | None,
) -> DataFrame:
    """Relabel silver posts in an inclusive date range with `labeler`, and return the fact table."""

    def find_sentiment_updates(silver: DataFrame) -> DataFrame:
        created_ts = F.col("created_ts")
        sentiment = F.struct("sentiment_score", "sentiment_label")
        in_range = silver.filter(
            (created_ts >= utc_midnight(start_date))
            & (created_ts < utc_midnight(end_date + DAY))
        )
        return labeler(in_range.withColumn("earlier", sentiment)).filter(
            sentiment != F.col("earlier")
        )

    _update_silver(warehouse, POSTS, find_sentiment_updates, update_rows)
    return publish_fact(warehouse, cutoff)


def erase_removed_posts(warehouse: Warehouse) -> None:
    """Delete all versions of posts removed by the forum from every layer, and correct the daily counts.

    Run after a completed update. IDs remain in `erased_posts` as tombstones to prevent re-ingestion into raw. Titles
    remain in the tables' `_replaced` directories and in the landing files until the warehouse owner deletes those.
    """
    key = list(POSTS.key)
    tombstones = erased_keys(warehouse, POSTS)
    removed_keys = (
        warehouse.stored_table("raw_posts")
        .read()
        .filter(F.col("text") == REMOVED_TEXT)
        .select(key)
        .distinct()
    )
    tombstones.append(removed_keys.join(tombstones.read(), key, "left_anti"))
    warehouse.register("erased_posts", tombstones)

    def find_rows_to_delete(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.join(tombstones.read(), key, "left_semi").select(
            FILE_COLUMN, *key, *extra_cols
        )

    def delete_from_table(name: str) -> None:
        table = warehouse.stored_table(name)
        remove_rows(
            table,
            materialize_to_parquet(find_rows_to_delete(with_source_file(table.read()))),
            key,
        )
        warehouse.register(name, table)

    run_in_parallel(
        warehouse.spark,
        *[
            partial(delete_from_table, f"{layer}_posts")
            for layer in ("raw", "quarantine", "bronze")
        ],
        partial(
            _update_silver,
            warehouse,
            POSTS,
            lambda silver: find_rows_to_delete(silver, "created_ts"),
            remove_rows,
        ),
    )


def _update_silver(
    warehouse: Warehouse,
    feed: Feed,
    find: Callable[[DataFrame], DataFrame],
    apply: Callable[[Table, DataFrame, Sequence[str]], None],
) -> None:
    name = f"silver_{feed.name}"
    daily_spec = DAILY_SENTIMENT if feed == POSTS else DAILY_PRICES
    silver = warehouse.stored_table(name)
    repair_log = JsonStateLog(warehouse.folder("repairs", name))
    daily_spec.job(warehouse, silver.read_stream()).catch_up()
    affected_rows = materialize_to_parquet(find(with_source_file(silver.read())))
    affected_days = collect_bounded(
        affected_rows.select(time_bucket_index(daily_spec.time, DAY)).distinct(),
        MAX_PARTITIONS,
        "days",
    )
    if stale_days := sorted(
        {day for (day,) in affected_days}.union(repair_log.latest().get("days", []))
    ):
        # Log the stale days first: once the files are rewritten, a retry has no other way to identify them.
        repair_log.add({"days": stale_days})
        apply(silver, affected_rows, feed.key)
        warehouse.register(name, silver)
        daily_spec.recompute(warehouse, silver.read(), stale_days)
        repair_log.add({})
