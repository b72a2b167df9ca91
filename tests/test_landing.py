"""Tests for JSON Lines parsing, schema evolution and landing zone ingestion. All test data is synthetic."""

import os

import pytest
from pyspark.sql.types import StructType

from moodmarket.feeds import POSTS, PRICES
from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.lines import infer_types, parse_lines, rejected_lines
from moodmarket.plans.refine import Refinery
from moodmarket.sources.landing import land_json, read_landing
from moodmarket.sources.schemas import SchemaHistory
from moodmarket.sources.tables import AppendTable
from moodmarket.streaming.checked import ValidatedTable
from moodmarket.streaming.layers import ingest_landing
from tests.compare import rows_of
from tests.helpers import at, write_landing_file, naive_timestamp, stopped_after


def make_lines_df(spark, *lines):
    return create_literal_df(spark, zip(lines), "line string")


def record(post_id, **more):
    return {"post_id": post_id, "created_utc": at("06-02"), **more}


@pytest.mark.parametrize(
    "line",
    [
        "",
        " ",
        "42",
        "null",
        '"a"',
        '{"a": "x"',
        '{"a": "x',
        '[{"a": "x"}]',
        '{"a": "x"} y',
        "{'a': 1}",
        "{},{}",
        "{}]",
    ],
)
def test_line_that_is_not_a_single_json_object_is_dropped(spark, line):
    assert parse_lines(
        make_lines_df(spark, line), StructType.fromDDL("a string")
    ).isEmpty()


def test_line_cannot_spoof_end_of_input_sentinel(spark):
    spoofed_lines = [
        '{"a": "x"},null] junk',
        '{"a": "x"},null,null]',
        '{"a": null},null]',
        '{"a": "x"},null',
    ]
    lines = make_lines_df(spark, *spoofed_lines, '{"a": "null,null]", "b": null}')
    assert rows_of(parse_lines(lines, StructType.fromDDL("a string"))) == [
        ("null,null]",)
    ]


def test_parses_iso_timestamps_with_decimal_comma_or_basic_format(spark):
    expected = {
        "2025-06-02T00:00:00,123Z": naive_timestamp("06-02 00:00:00.123"),
        "20250602T000000Z": naive_timestamp("06-02"),
        "20250602T020001,5+0200": naive_timestamp("06-02 00:00:01.5"),
        "20250602T0130-01": naive_timestamp("06-02 02:30"),
        "20250602": None,
        "20251302T000000Z": None,
    }
    lines = make_lines_df(
        spark, *(f'{{"a": "{text}", "t": "{text}"}}' for text in expected)
    )
    assert (
        dict(rows_of(parse_lines(lines, StructType.fromDDL("a string, t timestamp"))))
        == expected
    )


def test_infers_fields_from_lines_with_duplicate_keys(spark):
    lines = make_lines_df(
        spark,
        '{"a": 1, "a": 2.5, "fresh": true, "s": "1"}',
        '{"deep": {"b": 1, "b": 2}, "n": 3, "t": "x"}',
    )
    expected_types = {
        "a": "double",
        "fresh": "boolean",
        "s": "string",
        "deep": "string",
        "n": "bigint",
        "t": "string",
    }
    assert dict(rows_of(infer_types(lines).drop("hinted"))) == expected_types


def test_type_mismatch_nulls_only_the_affected_field(spark):
    lines = make_lines_df(
        spark,
        "{}",
        '{"n": "hidden", "t": "soon", "a": 12, "d": 1e3}',
        '{"n": 1.5, "a": "\\u00e9\\n"}',
    )
    parsed = parse_lines(
        lines, StructType.fromDDL("a string, n bigint, d double, t timestamp")
    )
    assert rows_of(parsed) == [
        ("12", None, 1000, None),
        ("é\n", None, None, None),
        (None, None, None, None),
    ]


def test_single_line_can_add_field_or_widen_type(spark):
    lines = make_lines_df(
        spark,
        '{"id": 1, "count": 1, "price": 1, "huge": 1, "exp": 1, "flag": true, "mixed": true, "empty": null}',
        '{"count": -9223372036854775808, "price": 1.0, "huge": 9223372036854775808, "exp": 1e2, "mixed": 1}',
        '{"flag": null, "nested": {"inner": 1}, "time": "2025-06-02T00:00:00Z"}',
        '{"cut": 1, "count": "x',
        '[{"listed": 1}]',
    )
    assert rows_of(infer_types(lines, {"id": "string", "absent": "date"})) == [
        ("absent", "date", True),
        ("count", "bigint", False),
        ("empty", "string", False),
        ("exp", "double", False),
        ("flag", "boolean", False),
        ("huge", "double", False),
        ("id", "string", True),
        ("mixed", "string", False),
        ("nested", "string", False),
        ("price", "double", False),
        ("time", "string", False),
    ]


def test_rejected_lines_report_first_failed_check(spark):
    reasons = {
        "{": "malformed",
        "{}": "missing_key",
        '{"post_id": 7, "created_utc": null}': "missing_time",
        '{"post_id": "", "created_utc": 1748822400}': "bad_time",
    }
    lines = make_lines_df(
        spark, *reasons, " \t", '{"post_id": 7, "created_utc": "2025-06-02T00:00:00Z"}'
    )
    assert dict(rows_of(rejected_lines(lines, POSTS))) == reasons


def test_landed_at_falls_back_to_file_modification_time(spark, tmp_path):
    (tmp_path / "manual.json").write_text('{"post_id": "a"}')
    os.utime(tmp_path / "manual.json", (0, at("06-05").timestamp()))
    write_landing_file(tmp_path, "06-04", [record("b")])
    landed = read_landing(spark, str(tmp_path), POSTS.record).select(
        "post_id", "landed_at"
    )
    assert rows_of(landed) == [
        ("a", naive_timestamp("06-05")),
        ("b", naive_timestamp("06-04")),
    ]


def test_schema_evolution_preserves_types_and_skips_conflicting_names(spark, warehouse):
    folder = warehouse.folder("schemas", "raw")
    declared_schema = StructType.fromDDL("id string")
    SchemaHistory(folder, declared_schema).evolve(
        make_lines_df(spark, '{"id": 1, "votes": 1}')
    )
    new_lines = make_lines_df(
        spark, '{"votes": "hidden", "Votes": 2, "landed_at": 3, "": 4, "a.b c": true}'
    )
    evolved_schema = SchemaHistory(folder, declared_schema).evolve(new_lines)
    assert evolved_schema == StructType.fromDDL(
        "id string, votes bigint, `a.b c` boolean"
    )
    assert SchemaHistory(folder, declared_schema).current() == evolved_schema


def test_backfilled_files_are_ingested_exactly_once(warehouse, tmp_path):
    write_landing_file(tmp_path, "07-01", [record("new")])
    ingest_landing(warehouse, POSTS, str(tmp_path))
    os.utime(
        write_landing_file(tmp_path, "01-01", [record("old")]),
        (0, at("01-01").timestamp()),
    )
    for _ in range(2):
        assert rows_of(
            ingest_landing(warehouse, POSTS, str(tmp_path)).read().select("post_id")
        ) == [("new",), ("old",)]


@pytest.mark.parametrize(
    ("owner", "step", "calls"),
    [(SchemaHistory, "settle", 1), (AppendTable, "append_batch", 2)],
)
def test_interrupted_ingestion_resumes_with_evolved_schema(
    warehouse, tmp_path, owner, step, calls
):
    write_landing_file(tmp_path, "07-01", [record("a", upvotes=3)])
    with stopped_after(owner, step, calls):
        ingest_landing(warehouse, POSTS, str(tmp_path))
    write_landing_file(tmp_path, "07-02", [record("b", upvotes="hidden")])
    raw = ingest_landing(warehouse, POSTS, str(tmp_path)).read()
    assert rows_of(raw.select("post_id", "upvotes")) == [("a", 3), ("b", None)]


@pytest.mark.parametrize("step_bytes", [1, 1 << 30])
def test_inferred_types_do_not_depend_on_batch_size(warehouse, tmp_path, step_bytes):
    write_landing_file(tmp_path, "07-01", [record("a", ratio=1, mood=None, tag=1)])
    write_landing_file(tmp_path, "07-02", [record("b", ratio=2.5, mood=True, tag="x")])
    raw = ingest_landing(warehouse, POSTS, str(tmp_path), step_bytes)
    assert len(raw.location.children()) == (2 if step_bytes == 1 else 1)
    assert rows_of(raw.read().select("ratio", "mood", "tag")) == [
        (1, None, "1"),
        (2.5, True, "x"),
    ]


def test_line_with_too_many_fields_is_saved_to_overflow_without_blocking_ingestion(
    warehouse, tmp_path
):
    write_landing_file(
        tmp_path,
        "07-01",
        [
            record("wide", **{f"key{n}": n for n in range(10_001)}),
            record("sound", upvotes=1),
        ],
    )
    raw = ingest_landing(warehouse, POSTS, str(tmp_path)).read()
    assert (
        rows_of(raw.select("post_id", "upvotes")) == [("sound", 1), ("wide", None)]
        and "key1" not in raw.columns
    )
    assert rows_of(warehouse.table("overflow_posts").select("reason")) == [
        ("too_many_fields",)
    ]


def test_price_feed_preserves_large_integer_precision(warehouse, tmp_path):
    key = {"symbol": "BTC", "timestamp": at("06-02")}
    for run, trade_id in (("07-01", 9007199254740993), ("07-02", 2.5)):
        write_landing_file(tmp_path, run, [key | {"trade_id": trade_id}])
        raw = ingest_landing(warehouse, PRICES, str(tmp_path))
    assert rows_of(raw.read().select("trade_id")) == [(2.5,), (9007199254740993,)]


def test_land_json_does_not_launch_a_job_per_empty_run(spark, tmp_path):
    runs = spark.range(100).selectExpr(
        "timestamp_seconds(id * 60) AS fetched_at", "'a' AS post_id"
    )
    spark.sparkContext.setJobGroup("empty runs", "")
    land_json(runs.limit(1), str(tmp_path), "fetched_at", all_runs=runs)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(list(tmp_path.glob("run=*"))) == 100
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("empty runs")) < 10


def test_bronze_commits_backlog_per_run_and_keeps_earliest_duplicate_on_resume(
    warehouse, tmp_path
):
    btc_key, eth_key = (
        {"symbol": symbol, "timestamp": at("06-02")} for symbol in ("BTC", "ETH")
    )
    write_landing_file(
        tmp_path, "07-03", [btc_key | {"open": 1}, eth_key | {"open": 5}]
    )
    write_landing_file(
        tmp_path,
        "07-02",
        [btc_key | {"open": 2, "venue": "desk"}, eth_key | {"open": 6}],
    )
    first_file = write_landing_file(tmp_path, "07-01", [btc_key | {"open": 4}])
    first_file.with_name("part-1.json").write_text(
        first_file.read_text().replace('"open": 4', '"open": 3')
    )
    pipeline = Refinery.for_prices(warehouse, step_bytes=1)
    # Interrupt after six appends: four files to raw, then the first run to bronze and silver.
    with stopped_after(ValidatedTable, "append", 6):
        pipeline.refine_landing(str(tmp_path))
    assert rows_of(warehouse.table("bronze_prices").select("open")) == [(3,)]
    tables = pipeline.refine_landing(str(tmp_path))
    assert (
        len(tables.raw.location.children()),
        len(tables.bronze.location.children()),
    ) == (4, 3)
    assert (
        rows_of(tables.raw.read().select("venue").dropna()) == [("desk",)]
        and tables.raw.read().count() == 6
    )
    assert rows_of(tables.silver.read().select("open")) == [(3,), (6,)]


def test_bronze_deduplicates_across_schema_change(warehouse, tmp_path):
    key = {"symbol": "BTC", "timestamp": at("06-02")}
    pipeline = Refinery.for_prices(warehouse)
    write_landing_file(
        tmp_path, "07-01", [key, key | {"open": 7, "volume": 1}, key | {"open": 5}]
    )
    pipeline.refine_landing(str(tmp_path))
    write_landing_file(
        tmp_path, "07-02", [key | {"open": 1.5, "volume": 2.5, "venue": "desk"}]
    )
    tables = pipeline.refine_landing(str(tmp_path))
    assert rows_of(tables.bronze.read()) == [
        ("BTC", 5, None, None, None, naive_timestamp("06-02"), "CoinGecko")
    ]
    assert rows_of(
        tables.quarantine.read().select("volume", "venue").dropna("all")
    ) == [(1, None), (2.5, "desk")]
