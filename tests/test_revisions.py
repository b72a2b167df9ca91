"""Check that merges, corrections, repairs and backfills are idempotent and rewrite only affected date partitions.

The posts and prices are synthetic.
"""

from functools import partial

import pytest

from moodmarket.feeds import PRICES
from moodmarket.functions.text import MatchMode
from moodmarket.functions.time import utc_date
from moodmarket.operators.refine import (
    deduplicate_by_arrival,
    project_prices,
    score_posts,
)
from moodmarket.plans.corrections import (
    corrected_prices,
    merge_corrections,
    recover_candles,
)
from moodmarket.plans.revisable import RevisableStore
from moodmarket.settings import LEXICON, Settings
from moodmarket.sources.tables import DatedTable
from tests.compare import rows_of
from tests.helpers import (
    make_candle,
    day,
    files_by_folder,
    make_input_table,
    naive_timestamp,
    post,
    stopped_after,
)


@pytest.fixture
def store(spark, warehouse):
    store = RevisableStore(warehouse, Settings())
    posts = [
        post(10, "a", "a prediction", "06-02"),
        post(11, "b", "rally", "06-03"),
        post(12, "c", "HODL", "06-04"),
    ]
    candles = [
        make_candle(arrival_id, time, 10, 11)
        for arrival_id, time in enumerate(["06-02", "06-03", "06-04"], 10)
    ]
    store.merge(
        make_input_table(spark, "posts", posts),
        make_input_table(spark, "candles", candles),
    )
    return store


def list_store_files(store):
    tables = (
        store.posts.silver,
        store.prices.silver,
        store.posts.daily,
        store.prices.daily,
        store.fact,
    )
    return [files_by_folder(table.location) for table in tables]


def collect_fact_rows(store):
    return rows_of(
        store.fact.read().select(
            "event_date", "total_mentions", "sentiment_direction", "price_change_pct"
        )
    )


def test_merge_preserves_unaffected_partitions_and_is_idempotent(spark, store):
    posts = make_input_table(
        spark,
        "posts",
        [post(20, "d", "crash", "06-03"), post(21, "a", "a later copy", "06-02")],
    )
    candles = make_input_table(
        spark,
        "candles",
        [make_candle(20, "06-05", 10, 9), make_candle(21, "06-02", 10, 99)],
    )
    files_before = list_store_files(store)
    assert store.merge(posts, candles) == {day("06-03"), day("06-05")}
    files_after = list_store_files(store)
    assert collect_fact_rows(store) == [
        (day("06-02"), 1, "negative_day", 10),
        (day("06-03"), 2, "neutral_day", 10),
        (day("06-04"), 1, "neutral_day", 10),
        (day("06-05"), 0, "neutral_day", -10),
    ]
    for partition in ("partition_date=2025-06-02", "partition_date=2025-06-04"):
        assert [files[partition] for files in files_after] == [
            files[partition] for files in files_before
        ]
    assert store.merge(posts, candles) == set()
    assert list_store_files(store) == files_after


@pytest.mark.parametrize(
    "writes", [1, 2, 3], ids=["after the counts", "after the fact", "after the removal"]
)
def test_earlier_duplicate_moves_post_across_partitions_when_interrupted_merge_is_retried(
    spark, store, writes
):
    earlier_duplicate = make_input_table(
        spark, "posts", [post(1, "b", "crash", "06-04")]
    )
    with stopped_after(DatedTable, "replace", writes):
        store.merge(earlier_duplicate)
    store.merge(earlier_duplicate)
    assert collect_fact_rows(store)[1:] == [
        (day("06-03"), 0, "neutral_day", 10),
        (day("06-04"), 2, "negative_day", 10),
    ]
    assert rows_of(store.posts.silver.read().select("post_id", "arrival_id")) == [
        ("a", 10),
        ("b", 1),
        ("c", 12),
    ]
    assert rows_of(store.posts.daily.read().select("event_date")) == [
        (day("06-02"),),
        (day("06-04"),),
    ]


def test_relabel_rewrites_only_partitions_in_date_range(store):
    files_before = list_store_files(store)
    for _ in range(2):
        store.relabel(
            day("06-03"),
            day("06-30"),
            partial(score_posts, lexicon=LEXICON, match=MatchMode.WORD),
        )
        assert [row[2] for row in collect_fact_rows(store)] == [
            "negative_day",
            "positive_day",
            "positive_day",
        ]
    unaffected_partition = "partition_date=2025-06-02"
    assert [files[unaffected_partition] for files in list_store_files(store)] == [
        files[unaffected_partition] for files in files_before
    ]
    assert store.posts.silver.read().count() == 3


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_corrections_keep_latest_complete_record_regardless_of_batch_order(
    spark, warehouse, order
):
    batches = [
        [make_candle(1, "06-02", 10, 11), make_candle(2, "06-03", 20, 21)],
        [make_candle(4, "06-02", 10, 13), make_candle(3, "06-02", 10, 12)],
        [
            make_candle(5, "06-02", None, 14),
            make_candle(6, None, 1, 1),
            make_candle(7, "06-04", 30, None),
        ],
    ]
    for batch_index in order:
        merge_corrections(
            warehouse, make_input_table(spark, "candles", batches[batch_index])
        )
    assert rows_of(
        corrected_prices(warehouse).read().select("close", "arrival_id")
    ) == [(13, 4), (21, 2)]


def test_recovery_repairs_only_incomplete_candles_from_one_complete_duplicate(
    spark, warehouse
):
    landing_rows = [
        make_candle(1, "06-02", None, 11),
        make_candle(2, "06-02", 10, None),
        make_candle(3, "06-02", 12, 13),
        make_candle(4, "06-02", 14, 15),
        make_candle(5, "06-02 04:00", 20, 21),
        make_candle(6, "06-02 04:00", 22, 23),
        make_candle(7, "06-03", 30, None),
    ]
    candles = make_input_table(spark, "candles", landing_rows)
    prices_df = project_prices(deduplicate_by_arrival(candles, PRICES))
    silver = warehouse.dated_table("silver", prices_df.schema, utc_date("timestamp"))
    silver.append(prices_df)
    report = recover_candles(silver, candles).select(
        "timestamp", "recovered", "donor_arrival_id"
    )
    assert rows_of(report) == [
        (naive_timestamp("06-02"), True, 3),
        (naive_timestamp("06-03"), False, None),
    ]
    files_after_repair = files_by_folder(silver.location)
    assert recover_candles(silver, candles).count() == 1
    assert files_by_folder(silver.location) == files_after_repair
    assert rows_of(silver.read().select("open", "close")) == [
        (12, 13),
        (20, 21),
        (30, None),
    ]
