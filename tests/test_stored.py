"""Tests for a persisted warehouse: repairs, custom rules, reports, the catalog and fact table history.

All posts and prices are synthetic.
"""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodmarket.catalog import TABLE_DESCRIPTIONS, FACT_TABLE
from moodmarket.feeds import LAYERS, POSTS, PRICES
from moodmarket.functions.text import MatchMode
from moodmarket.operators.history import fact_history
from moodmarket.operators.quality import Action, Rule, RuleViolation
from moodmarket.operators.refine import (
    deduplicate_by_arrival,
    deduplicate_mentions,
    score_posts,
)
from moodmarket.plans import reports
from moodmarket.plans.compaction import compact_tables
from moodmarket.plans.end_to_end import update_warehouse
from moodmarket.plans.publish import publish_dimensions, publish_gold
from moodmarket.plans.refine import Refinery
from moodmarket.plans.repair import erase_removed_posts, relabel_posts, repair_candles
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries import equivalent_sql, stored
from moodmarket.settings import CALENDAR, KEYWORDS, LEXICON, Settings
from moodmarket.sources import exchange
from moodmarket.sources.location import Location
from moodmarket.sources.tables import AppendTable
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.checked import rule_totals
from moodmarket.streaming.daily import DAILY_SENTIMENT
from moodmarket.streaming.job import append_job
from tests.compare import assert_matches_sql, connect_duckdb, rows_of
from tests.helpers import (
    at,
    make_candle,
    day,
    make_input_table,
    write_landing_file,
    post,
    stopped_after,
)


def make_post(post_id, text, **extra_fields):
    return {
        "post_id": post_id,
        "text": text,
        "created_utc": at("07-02"),
        "keyword": "btc",
        **extra_fields,
    }


def priced(time, open_price, close_price, high=99):
    return {
        "symbol": "BTC",
        "timestamp": at(time),
        "open": open_price,
        "high": high,
        "low": 1,
        "close": close_price,
    }


def get_fact_metrics(warehouse):
    return rows_of(
        warehouse.table(FACT_TABLE).select(
            "positive_mentions", "negative_mentions", "open_price", "close_price"
        )
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose path contains characters that require URL encoding."""
    return Warehouse(
        spark, str(tmp_path / "my data+100%"), Warehouse.scratch(spark).namespace
    )


@pytest.fixture
def update(warehouse, tmp_path):
    def land_and_update(run_date, posts, prices, **options):
        write_landing_file(tmp_path / "posts", run_date, posts)
        write_landing_file(tmp_path / "prices", run_date, prices)
        update_warehouse(
            warehouse,
            str(tmp_path / "posts"),
            str(tmp_path / "prices"),
            Settings(),
            **options,
        )

    return land_and_update


def test_repairs_update_fact_recover_from_failure_and_persist_across_updates(
    warehouse, update
):
    def repair():
        repair_candles(warehouse, None)
        relabel_posts(
            warehouse,
            day("07-01"),
            day("07-02"),
            partial(score_posts, lexicon=LEXICON, match=MatchMode.WORD),
            None,
        )

    def get_modification_times():
        tables = ("silver_posts", "silver_prices", "daily_prices", "daily_sentiment")
        return [
            rows_of(warehouse.table(name).select("_metadata.file_modification_time"))
            for name in tables
        ]

    update(
        "07-03",
        [make_post("a", "HODL"), make_post("b", "a prediction")],
        [priced("07-02 06:00", None, 11)],
    )
    update("07-04", [], [priced("07-02 06:00", 10, 12)])
    assert get_fact_metrics(warehouse) == [(0, 1, None, 11)]
    with stopped_after(exchange, "finish_exchange"):
        repair()
    assert get_fact_metrics(warehouse) == [(0, 1, None, 11)]
    repair()
    assert get_fact_metrics(warehouse) == [(1, 0, 10, 12)]
    modification_times = get_modification_times()
    repair()
    assert get_modification_times() == modification_times
    assert warehouse.folder("tables", "silver_prices").matching(
        "_replaced/*/*"
    ), "a stored warehouse loses no file"
    late_prices = [priced("07-02 06:00", 1, 1), priced("07-02 09:00", 12, 13)]
    update(
        "07-05", [make_post("a", "crash"), make_post("c", "a prediction")], late_prices
    )
    assert get_fact_metrics(warehouse) == [(1, 1, 10, 13)]
    assert (
        warehouse.table("silver_posts").count(),
        warehouse.table("silver_prices").count(),
    ) == (3, 2)


def test_erased_post_is_purged_and_not_reingested_after_failure(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)

    def ingest_posts(run_date, *posts):
        write_landing_file(tmp_path, run_date, posts)
        silver = (
            Refinery.for_posts(warehouse, KEYWORDS, LEXICON)
            .refine_landing(str(tmp_path))
            .silver
        )
        DAILY_SENTIMENT.job(warehouse, silver.read_stream()).catch_up()

    ingest_posts(
        "07-03",
        make_post("a", "private title", created_utc=at("07-01")),
        make_post("b", "rally"),
        make_post("A", "[Removed]"),
    )
    ingest_posts("07-04", make_post("a", "[removed]"))
    with stopped_after(exchange, "finish_exchange"):
        erase_removed_posts(warehouse)
    erase_removed_posts(warehouse)
    ingest_posts("07-05", make_post("a", "private title"), make_post("c", "crash"))
    for layer in LAYERS:
        assert rows_of(warehouse.table(f"{layer}_posts").select("post_id")) == [
            ("A",),
            ("b",),
            ("c",),
        ]
    assert rows_of(warehouse.table("daily_sentiment")) == [
        ("BTC", day("07-02"), 1, 1, 1, 3)
    ]
    files = [
        file
        for file in Path(warehouse.root.path.removeprefix("file:")).rglob("*")
        if file.is_file()
    ]
    assert [
        any(title in file.read_bytes() for file in files)
        for title in (b"rally", b"private")
    ] == [True, False]


def test_compaction_preserves_stream_progress_and_recovers_from_failure(
    spark, warehouse
):
    table = warehouse.append_table("raw_posts", spark.range(0).schema)

    def run_consumer(name):
        job = append_job(warehouse, name, table.read_stream())
        job.catch_up()
        return rows_of(job.table.read())

    for start_id, consumers in ((0, ["ahead", "behind"]), (3, ["ahead"]), (6, [])):
        table.append(spark.range(start_id, start_id + 3, 1, 3))
        list(map(run_consumer, consumers))
    with stopped_after(AppendTable, "append_batch"):
        run_consumer("ahead")
    table.append(spark.range(9, 12, 1, 3))
    warehouse.register("raw_posts", table)
    with stopped_after(Location, "move_to", 4):
        compact_tables(warehouse, names=["raw_posts"])
    compact_tables(warehouse, names=["raw_posts"])
    # Expect one file per distinct set of consumers, plus the three files in the uncommitted batch.
    assert len(warehouse.table("raw_posts").inputFiles()) == 6
    assert (
        run_consumer("ahead")
        == run_consumer("behind")
        == run_consumer("new")
        == rows_of(table.read())
        == list(zip(range(12)))
    )


def test_compacted_layers_store_and_read_each_row_exactly_once(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as conn:
        expected_counts = conn.sql(equivalent_sql("stored_table_sizes")).df().iloc[0]
    report = stored.compact_layer_tables(spark, awkward_dir).collect()
    snapshot = Snapshot(spark, awkward_dir)
    landed_counts = {
        feed.name: snapshot.records(feed).count() for feed in (POSTS, PRICES)
    }
    assert len(report) == 8
    for row in report:
        source_table = f"{'bronze' if row.layer == 'silver' else 'raw'}_{row.feed}"
        assert row.rows_before == row.rows_after and row.files_after < row.files_before
        assert row.rows_final == expected_counts[f"{row.layer}_{row.feed}"]
        assert row.rows_read == (
            landed_counts[row.feed]
            if row.layer == "raw"
            else expected_counts[source_table]
        )


def test_custom_rules_and_schema_hints_apply_to_every_layer(warehouse, update):
    options = {
        "rules": stored.CALLER_RULES | {"raw_prices": []},
        "hints": stored.CALLER_HINTS,
    }
    update(
        "07-03",
        [make_post("gone", "[removed]")],
        [priced("07-02", 10, 11, high=0)],
        **options,
    )
    assert dict(warehouse.table("raw_posts").dtypes)["upvotes"] == "string"
    posts = [
        make_post("a", "crash", upvotes="hidden"),
        make_post("a", "rally", upvotes=7),
        make_post("gone", "crash"),
    ]
    update("07-04", posts, [], **options)
    assert get_fact_metrics(warehouse) == [(1, 0, 10, 11)]
    rule_counts = rule_totals(warehouse).filter(
        "rule_name IN ('votes_shown', 'not_removed', 'ordered_range')"
    )
    assert rows_of(rule_counts.select("rule_name", "passed", "failed")) == [
        ("not_removed", 1, 1),
        ("ordered_range", 0, 1),
        ("votes_shown", 3, 1),
    ]
    with pytest.raises(RuleViolation, match="positive_open"):
        update(
            "07-05", [make_post("b", "rally")], [priced("07-02 09:00", 0, 5)], **options
        )
    assert get_fact_metrics(warehouse) == [(1, 0, 10, 11)]


def test_rejects_rules_and_schema_hints_for_unsupported_targets(warehouse):
    with pytest.raises(ValueError, match="daily_prices"):
        update_warehouse(
            warehouse,
            "a",
            "b",
            Settings(),
            rules={"daily_prices": [Rule("any", "true", Action.FAIL)]},
        )
    with pytest.raises(ValueError, match="candles"):
        update_warehouse(warehouse, "a", "b", Settings(), hints={"candles": {}})


def test_reports_on_reopened_warehouse_scan_only_gold_tables(
    spark, warehouse, awkward_dir
):
    snapshot = Snapshot(spark, awkward_dir)
    publish_gold(warehouse, snapshot.mentions, snapshot.silver_prices, snapshot.cutoff)
    publish_dimensions(warehouse, snapshot.table("assets"), *CALENDAR)
    reopened_warehouse = Warehouse(
        spark, warehouse.root.path, Warehouse.scratch(spark).namespace
    )
    for name in reports.REPORTS:
        report = reports.report(reopened_warehouse, name)
        assert {file.split("/")[-3] for file in report.inputFiles()} == set(
            reports.REPORTS[name][1:]
        )
        if sql := equivalent_sql(name):
            with connect_duckdb(awkward_dir) as conn:
                assert_matches_sql(
                    report.select(conn.sql(sql).columns), awkward_dir, sql
                )
    first_result, second_result = (
        rows_of(reports.write_report(reopened_warehouse, "executive")) for _ in range(2)
    )
    assert (
        first_result
        == second_result
        == rows_of(reopened_warehouse.table("report_executive"))
    )


def test_catalog_lists_all_tables_with_descriptions_and_row_counts(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as conn:
        counts = conn.sql(equivalent_sql("stored_table_sizes"))
        expected = sorted(
            zip(
                counts.columns,
                map(TABLE_DESCRIPTIONS.get, counts.columns),
                counts.fetchall()[0],
                strict=True,
            )
        )
    assert (
        rows_of(stored.warehouse_catalog(spark, awkward_dir)) == expected
        and len(expected) == 20
    )
    assert len(set(TABLE_DESCRIPTIONS.values())) == len(TABLE_DESCRIPTIONS)


def test_fact_history_adds_version_when_a_value_changes(spark, warehouse):
    def make_landed_df(name, *rows):
        """Build an input DataFrame whose landed_at is in June, using arrival_id as the day of the month."""
        landed_at = F.make_timestamp(
            *map(F.lit, (2025, 6, F.col("arrival_id"), 23, 0, 0, "UTC"))
        )
        return make_input_table(spark, name, rows).withColumn("landed_at", landed_at)

    posts = make_landed_df(
        POSTS.name,
        post(2, "a", "rally", "06-02"),
        post(5, "a", "crash", "06-02"),
        post(7, "b", "", "06-02"),
    )
    candle_specs = {
        3: ("01:00", 11),
        4: ("02:00", 11),
        7: ("03:00", 9),
        9: ("04:00", 11),
    }
    candles = make_landed_df(
        "candles",
        *[
            make_candle(n, f"06-02 {time}", 10, close)
            for n, (time, close) in candle_specs.items()
        ],
    )
    mentions = deduplicate_mentions(posts, KEYWORDS, LEXICON, also=["landed_at"])
    versions = warehouse.publish(
        "fact_history", fact_history(mentions, deduplicate_by_arrival(candles, PRICES))
    )
    assert rows_of(
        versions.select(
            "valid_from", "valid_to", "total_mentions", "close_price", "aligned_flag"
        )
    ) == [
        (day("06-03"), day("06-07"), 1, 11, 1),
        (day("06-07"), day("06-09"), 2, 9, 0),
        (day("06-09"), None, 2, 11, 1),
    ]
    as_of_prices = [
        reports.fact_as_of(warehouse, day(as_of)).select("close_price")
        for as_of in ("06-02", "06-06", "06-07")
    ]
    assert list(map(rows_of, as_of_prices)) == [[], [(11,)], [(9,)]]
