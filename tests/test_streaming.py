"""Tests that streams match batch results for any micro-batch split and recover from failures between write and commit.

All posts and prices are synthetic.
"""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from moodmarket.feeds import ARRIVAL_ID_COLUMN, POSTS, PRICES
from moodmarket.models.plugin import make_python_labeler
from moodmarket.operators import gold
from moodmarket.operators.quality import audit_rules
from moodmarket.operators.refine import (
    enrich_posts,
    project_posts,
    project_prices,
    to_raw,
)
from moodmarket.plans.backfill import Backfill
from moodmarket.plans.refine import Refinery
from moodmarket.plans.snapshot import Snapshot
from moodmarket.session import STREAM_OPTIONS, stream_session
from moodmarket.settings import KEYWORDS, LEXICON
from moodmarket.sources.location import Location, JsonStateLog
from moodmarket.sources.replay import RecordReplay
from moodmarket.sources.tables import AppendTable, DatedTable
from moodmarket.streaming import views
from moodmarket.streaming.alerts import alerts_job
from moodmarket.streaming.bursts import mention_bursts_job
from moodmarket.streaming.checked import ValidatedTable, rule_totals
from moodmarket.streaming.daily import DAILY_PRICES, DAILY_SENTIMENT
from moodmarket.streaming.dedup import dedup_job
from moodmarket.streaming.prices_at_posts import prices_at_posts_job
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


class StreamSource:
    """Table-backed streaming source that applies the `shape` transform to input rows before appending them."""

    def __init__(self, warehouse, name, shape):
        self._rows = lambda rows: shape(make_input_table(warehouse.spark, name, rows))
        self._table = warehouse.append_table(f"source_{name}", self._rows([]).schema)
        self.stream = self._table.read_stream()

    def add(self, *rows):
        self._table.append(self._rows(rows))


def to_silver(landed):
    return enrich_posts(
        project_posts(to_raw(landed, POSTS), also=[ARRIVAL_ID_COLUMN, "landed_at"]),
        KEYWORDS,
        LEXICON,
    )


@pytest.fixture
def posts(warehouse):
    return StreamSource(warehouse, "posts", to_silver)


@pytest.fixture
def candles(warehouse):
    return StreamSource(
        warehouse, "candles", lambda landed: project_prices(to_raw(landed, PRICES))
    )


def run_with_batch_replay(job, owner=DatedTable, step="replace", calls=1):
    """Interrupt the job between writing and committing a batch, then rerun it to replay that batch."""
    with stopped_after(owner, step, calls):
        job.catch_up()
    job.catch_up()


@pytest.mark.parametrize(
    ("owner", "step", "calls"),
    [
        (ValidatedTable, "append", 1),
        (AppendTable, "append_batch", 2),
        (ValidatedTable, "append", 3),
    ],
    ids=["after raw", "between bronze and its counts", "after silver"],
)
def test_layers_resume_without_data_loss_or_duplicates(warehouse, owner, step, calls):
    source = StreamSource(warehouse, "posts", lambda df: df)
    refine = partial(
        Refinery.for_posts(warehouse, KEYWORDS, LEXICON).refine_records, source.stream
    )
    source.add(
        post(3, "a", "crash", "06-09"),
        post(1, "a", "no time", None),
        post(2, "a", "rally", "06-02"),
    )
    with stopped_after(owner, step, calls):
        refine()
    source.add(post(4, "a", None, "06-02"), post(5, "b", "", "01-01"))
    tables = refine()
    assert rows_of(tables.silver.read().select("post_id", "sentiment_label")) == [
        ("a", "positive"),
        ("b", "neutral"),
    ]
    assert rows_of(tables.raw.read().select(ARRIVAL_ID_COLUMN)) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert rows_of(tables.quarantine.read().select(ARRIVAL_ID_COLUMN)) == [(4,), (5,)]
    assert rows_of(rule_totals(warehouse).filter("failed > 0")) == [
        ("bronze_posts", "non_empty_text", "keep", 1, 1),
        ("raw_posts", "valid_created_utc", "drop", 4, 1),
    ]


def test_silver_files_are_sorted_by_time(spark, warehouse, awkward_dir):
    replay = RecordReplay.in_arrival_order(
        Snapshot(spark, awkward_dir).records(PRICES), 1
    )
    next(replay.deliveries())
    files = (
        Refinery.for_prices(warehouse)
        .refine_records(replay.stream)
        .silver.read()
        .inputFiles()
    )
    timestamps_by_file = [
        pq.read_table(file)["timestamp"].to_pylist() for file in files
    ]
    assert len(timestamps_by_file[0]) > 100 and all(
        timestamps == sorted(timestamps) for timestamps in timestamps_by_file
    )


def test_task_retries_do_not_change_rows_or_rule_counts(spark, warehouse, awkward_dir):
    def fail_on_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")
        return ["retried"] * len(texts)

    snapshot = Snapshot(spark, awkward_dir)
    replay = RecordReplay.in_arrival_order(snapshot.records(POSTS), 2)
    labeler = make_python_labeler(fail_on_first_attempt)
    job = dedup_job(
        warehouse,
        "kept",
        to_raw(replay.stream, POSTS),
        POSTS.key,
        shape=labeler,
        rules=POSTS.bronze_rules,
    )
    for _ in replay.deliveries():
        job.catch_up()
    assert rows_of(project_posts(job.table.read())) == rows_of(snapshot.bronze_posts)
    rule_counts = (
        rule_totals(warehouse).filter("table_name = 'kept'").drop("table_name")
    )
    assert rows_of(rule_counts) == rows_of(
        audit_rules(snapshot.bronze_posts, POSTS.bronze_rules)
    )


@pytest.mark.parametrize("parts", [1, 5])
def test_daily_prices_are_independent_of_batch_boundaries(
    spark, warehouse, awkward_dir, parts
):
    snapshot = Snapshot(spark, awkward_dir)
    backfill = Backfill(warehouse)
    silver = backfill.add(
        PRICES,
        RecordReplay.in_arrival_order(snapshot.records(PRICES), parts),
        project_prices,
    )
    daily_prices = backfill.fill(DAILY_PRICES.job(warehouse, silver.read_stream()))
    assert len(files_by_folder(silver.location)) == parts
    assert rows_of(silver.read()) == rows_of(snapshot.silver_prices)
    assert rows_of(daily_prices) == rows_of(snapshot.daily_prices)


def test_late_post_updates_its_day_without_rewriting_other_partitions(warehouse, posts):
    job = DAILY_SENTIMENT.job(warehouse, posts.stream)
    posts.add(post(1, "a", "rally", "01-05"), post(2, "b", "rally", "06-02"))
    job.catch_up()
    june_files = files_by_folder(job.table.location)["partition_date=2025-06-01"]
    posts.add(post(3, "c", None, "01-05"))
    run_with_batch_replay(job)
    assert rows_of(job.table.read()) == [
        ("BTC", day("01-05"), 1, 0, 0, 2),
        ("BTC", day("06-02"), 1, 0, 0, 1),
    ]
    assert (
        files_by_folder(job.table.location)["partition_date=2025-06-01"] == june_files
    )


def test_job_runs_with_processing_time_trigger(warehouse, candles):
    job = DAILY_PRICES.job(warehouse, candles.stream)
    expected = {
        make_candle(1, "06-02 12:00", 10, 11): (10, 11, 10),
        make_candle(2, "06-02", 22, 9): (22, 11, -50),
    }
    query = job.start(every="100 milliseconds")
    try:
        for row, prices in expected.items():
            candles.add(row)
            query.processAllAvailable()
            assert rows_of(job.table.read().drop(*gold.DAY_KEY)) == [prices]
    finally:
        query.stop()


def test_job_does_not_modify_session_config(spark, warehouse, candles):
    conf_before = spark.conf.getAll
    DAILY_PRICES.job(warehouse, candles.stream).catch_up()
    assert spark.conf.getAll == conf_before


def test_stream_session_clones_session_without_streaming_config(spark):
    base_session = spark.newSession()
    key = next(iter(STREAM_OPTIONS))
    base_session.conf.unset(key)
    base_session.conf.set("spark.sql.shuffle.partitions", "5")
    conf_before = base_session.conf.getAll
    clone = stream_session(base_session)
    assert (clone.conf.get(key), clone.conf.get("spark.sql.shuffle.partitions")) == (
        STREAM_OPTIONS[key],
        "5",
    )
    assert base_session.conf.getAll == conf_before and stream_session(spark) is spark


def test_live_fact_requires_a_candle_and_updates_on_new_posts(
    warehouse, posts, candles
):
    job = views.live_fact_job(
        warehouse, posts.stream, candles.stream, cutoff=day("06-01")
    )

    def get_alignment_rows():
        return rows_of(
            job.table.read().select(
                "total_mentions", "sentiment_direction", "aligned_flag"
            )
        )

    posts.add(post(1, "a", "rally", "06-02"), post(2, "b", "rally", "06-03"))
    job.catch_up()
    assert get_alignment_rows() == []
    candles.add(make_candle(1, "06-01 23:00", 9, 10), make_candle(2, "06-02", 10, 11))
    run_with_batch_replay(job)
    assert get_alignment_rows() == [(1, "positive_day", 1)]
    posts.add(post(3, "c", "crash", "06-02"), post(4, "d", "panic", "06-02"))
    job.catch_up()
    assert get_alignment_rows() == [(3, "negative_day", 0)]


def test_run_metrics_do_not_double_count_replayed_batches(warehouse, posts):
    job = views.run_metrics_job(warehouse, posts.stream, POSTS.bronze_rules[:2])
    for row in (post(1, "a", " ", "06-02"), post(2, "b", "fine", "06-02")):
        posts.add(row)
        run_with_batch_replay(job)
    assert rows_of(job.table.read().drop("landed_at")) == [
        ("non_empty_text", 1, 1),
        ("non_null_text", 2, 0),
    ]


@pytest.mark.parametrize("chunk_width", [1, 1_000_000])
def test_alert_fires_once_in_batch_that_reaches_daily_threshold(
    warehouse, posts, chunk_width
):
    job = alerts_job(warehouse, posts.stream, chunk_width=chunk_width)

    def add_posts(start_id, *titles):
        posts.add(
            *[
                post(arrival_id, f"p{arrival_id}", title, "06-02")
                for arrival_id, title in enumerate(titles, start_id)
            ][::-1]
        )

    add_posts(1, "crash", "rally", "crash", "rally", "rally", "rally", "rally")
    job.catch_up()
    assert job.table.read().isEmpty()
    add_posts(8, "hello", "rally", "crash")
    run_with_batch_replay(job, AppendTable, "append_batch")
    assert rows_of(job.table.read()) == [("BTC", day("06-02"), "p9", "positive", 6, 2)]
    add_posts(11, *["crash"] * 30)
    job.catch_up()
    assert job.table.read().count() == 1


@pytest.mark.parametrize(
    "stop",
    [(JsonStateLog, "add", 1), (DatedTable, "replace", 1), (DatedTable, "replace", 2)],
    ids=["once staged", "after the stretches", "after the bursts"],
)
def test_late_post_merges_bursts_across_month_boundary(warehouse, posts, stop):
    job = mention_bursts_job(warehouse, posts.stream)
    times = [
        "06-30 23:00",
        "06-30 23:30",
        "06-30 23:30",
        "07-01 00:30",
        "07-01 00:45",
        "07-01 01:15",
        "07-01 01:45:01",
    ]
    posts.add(
        *[post(arrival_id, time, "any", time) for arrival_id, time in enumerate(times)]
    )
    job.catch_up()
    assert rows_of(job.table.read().select("post_count")) == [(3,), (3,)]
    posts.add(post(9, "late", "any", "07-01 00:00"))
    run_with_batch_replay(job, *stop)
    assert rows_of(job.table.read()) == [
        ("BTC", naive_timestamp("06-30 23:00"), naive_timestamp("07-01 01:15"), 7)
    ]
    posts.add(post(10, "inside", "any", "06-30 23:01"))
    job.catch_up()
    assert rows_of(job.table.read()) == [
        ("BTC", naive_timestamp("06-30 23:00"), naive_timestamp("07-01 01:15"), 8)
    ]


def test_late_candle_updates_posts_within_as_of_join_tolerance(
    warehouse, posts, candles
):
    job = prices_at_posts_job(warehouse, posts.stream, candles.stream)

    def get_post_prices():
        return rows_of(warehouse.table("prices_at_posts").select("post_id", "price"))

    posts.add(
        post(1, "a", "", "06-03 03:00"),
        post(2, "b", "", "06-03 03:00:01"),
        post(3, "far", "", "06-20"),
    )
    job.catch_up()
    candles.add(
        make_candle(1, "06-02 23:00", 10, 11), make_candle(2, "06-03 02:00", None, 12)
    )
    run_with_batch_replay(job, Location, "move_to", 2)
    assert get_post_prices() == [("a", 10), ("b", None), ("far", None)]
    posts.add(post(4, "c", "", "06-03 00:00"))
    candles.add(
        make_candle(3, "06-03 03:00", 20, 21), make_candle(4, "06-02 22:30", 30, 31)
    )
    run_with_batch_replay(job, DatedTable, "append", 2)
    assert get_post_prices() == [("a", 20), ("b", 20), ("c", 10), ("far", None)]
    open_prices = warehouse.spark.read.parquet(
        warehouse.folder("tables", "opens").path, recursiveFileLookup=True
    )
    assert rows_of(open_prices.select("open")) == [(10,), (20,), (30,)]


def test_late_candle_rewrites_only_file_with_affected_post(warehouse, posts, candles):
    job = prices_at_posts_job(warehouse, posts.stream, candles.stream)

    def get_modification_times():
        return dict(
            rows_of(
                job.table.read().select(
                    "post_id", F.col("_metadata.file_modification_time")
                )
            )
        )

    for post_id, time, keyword in (
        ("a", "03:00", "btc"),
        ("b", "20:00", "btc"),
        ("c", "03:00", "eth"),
    ):
        posts.add(post(1, post_id, "", f"06-03 {time}", keyword))
        job.catch_up()
    times_before = get_modification_times()
    candles.add(make_candle(1, "06-03 02:00", 10, 11))
    job.catch_up()
    assert [
        post_id
        for post_id, time in get_modification_times().items()
        if time != times_before[post_id]
    ] == ["a"]
