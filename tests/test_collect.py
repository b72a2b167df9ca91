"""Tests for the collectors and their landing directories, using synthetic listings and responses."""

import json

import pytest
from pyspark.sql import functions as F

from moodmarket.analytics.prices import summarize_lookbacks
from moodmarket.feeds import POSTS, PRICES
from moodmarket.functions.text import MatchMode
from moodmarket.operators.responses import decode_ohlc
from moodmarket.plans.collect import collect_posts, collect_prices
from moodmarket.settings import ASSETS
from moodmarket.sources.inputs import assets_table
from moodmarket.sources.landing import read_landing
from tests.compare import rows_of
from tests.helpers import (
    at,
    make_candle,
    files_by_folder,
    make_input_table,
    naive_timestamp,
)


def listing(post_id, title, created="06-02", run="06-03", channel="Bitcoin"):
    return (
        post_id,
        title,
        created and at(created).timestamp(),
        channel,
        "a body about ethereum",
        at(run),
    )


def make_response(body, run="06-03", status=200, coin="bitcoin"):
    return (
        1,
        at(run),
        coin,
        status,
        body if body is None or isinstance(body, str) else json.dumps(body),
    )


def entry(time, *prices):
    return [int(at(time).timestamp() * 1000), *(prices or (1, 2, 0.5, 1.5))]


def land_posts(spark, root, rows, **kwargs):
    collect_posts(make_input_table(spark, "listings", rows), str(root), **kwargs)
    return read_landing(spark, str(root), POSTS.record)


def land_prices(spark, root, rows, **kwargs):
    return collect_prices(
        make_input_table(spark, "payloads", rows),
        str(root),
        assets_table(spark, ASSETS),
        **kwargs
    )


def test_each_run_writes_json_lines_to_its_own_partition(spark, tmp_path):
    land_posts(
        spark,
        tmp_path,
        [
            listing("a", 'BTC\n"up"', run="06-03 04:05:06"),
            listing("b", "weather", run="06-04"),
        ],
    )
    texts = {
        folder.name: [file.read_text() for file in folder.glob("part-*")]
        for folder in tmp_path.glob("run=*")
    }
    assert texts.keys() == {"run=20250603_040506", "run=20250604_000000"}
    assert "".join(texts["run=20250604_000000"]) == ""
    assert json.loads("".join(texts["run=20250603_040506"])) == {
        "post_id": "a",
        "text": 'BTC\n"up"',
        "created_utc": "2025-06-02T00:00:00.000000Z",
        "subreddit": "Bitcoin",
        "keyword": "btc",
    }


def test_rerun_overwrites_only_its_own_partition(spark, tmp_path):
    land_posts(
        spark,
        tmp_path,
        [listing(run, "btc", run=run) for run in ("06-03", "06-04", "06-05")],
    )
    files_before = files_by_folder(tmp_path)
    landed = land_posts(
        spark,
        tmp_path,
        [listing("new", "eth", run="06-04"), listing("x", "weather", run="06-05")],
    )
    assert rows_of(landed.select("post_id")) == [("06-03",), ("new",)]
    assert (
        files_by_folder(tmp_path)["run=20250603_000000"]
        == files_before["run=20250603_000000"]
    )


def test_limit_applies_before_keyword_filter(spark, tmp_path):
    rows = [
        listing("old", "btc", "06-01"),
        listing("new", "weather", "06-02"),
        listing("timeless", "btc", None),
    ]
    assert land_posts(spark, tmp_path, rows, limit=1).isEmpty()
    assert rows_of(land_posts(spark, tmp_path, rows, limit=2).select("post_id")) == [
        ("old",)
    ]


def test_channels_keywords_and_match_mode_are_configurable(spark, tmp_path):
    rows = [
        listing("a", "Gold!", channel="Metals"),
        listing("b", "golden", channel="Metals"),
        listing("c", "gold"),
    ]
    landed = land_posts(
        spark,
        tmp_path,
        rows,
        channels=["Metals"],
        keywords=["GOLD"],
        match=MatchMode.WORD,
    )
    assert rows_of(landed.select("post_id", "keyword")) == [("a", "gold")]


def test_prices_round_trip_with_double_precision(spark, tmp_path):
    land_prices(
        spark,
        tmp_path,
        [
            make_response(
                [entry("06-02 00:00:00.125", 108234.567, 0.1 + 0.2, 5e-324, None)]
            )
        ],
    )
    assert rows_of(read_landing(spark, str(tmp_path), PRICES.record)) == [
        (
            naive_timestamp("06-03"),
            "BTC",
            naive_timestamp("06-02 00:00:00.125"),
            108234.567,
            0.1 + 0.2,
            5e-324,
            None,
        )
    ]


def test_failed_responses_are_reported_and_not_written(spark, tmp_path, caplog):
    failed = [
        make_response(None, status=None),
        make_response("slow down", status=429),
        make_response([entry("06-02")], status=500),
        make_response("[[1,"),
        make_response({"error": "none"}),
        make_response([]),
        make_response("untracked", status=404, coin="other"),
    ]
    failure_counts = {
        "timeout": 1,
        "rate_limited": 1,
        "http_error": 1,
        "unreadable": 2,
        "empty": 1,
    }
    assert land_prices(spark, tmp_path, failed) == failure_counts
    assert not files_by_folder(tmp_path)
    assert (
        land_prices(
            spark, tmp_path, [*failed, make_response([entry("06-02")], run="06-04")]
        )
        == failure_counts
    )
    assert list(files_by_folder(tmp_path)) == ["run=20250604_000000"]
    assert "rate_limited" in caplog.text


@pytest.mark.parametrize(("days", "candles"), [(1, 2), ("7", 3), ("MAX", 4)])
def test_lookback_window_excludes_start_and_includes_end(
    spark, tmp_path, days, candles
):
    times = ["01-01", "06-02", "06-02 00:00:01", "06-03", "06-03 00:00:01"]
    land_prices(
        spark, tmp_path, [make_response([entry(time) for time in times])], days=days
    )
    assert read_landing(spark, str(tmp_path), PRICES.record).count() == candles


@pytest.mark.parametrize("days", [2, "0", "", "thirty", None])
def test_invalid_lookback_is_rejected_before_writing(spark, tmp_path, days):
    with pytest.raises(ValueError, match="look-back"):
        land_prices(spark, tmp_path, [make_response([entry("06-02")])], days=days)
    with pytest.raises(ValueError, match="look-back"):
        summarize_lookbacks(
            make_input_table(spark, "candles", [make_candle(1, "06-02", 1, 2)]),
            at("06-03"),
            ["Max", days],
        )
    assert not list(tmp_path.iterdir())


def test_decode_ohlc_pads_short_entries_and_truncates_long_entries(spark):
    responses = make_input_table(
        spark,
        "payloads",
        [make_response([entry("06-02", 1), entry("06-02", 2, 3, 4, 5, 6)])],
    )
    prices = decode_ohlc(responses).select(F.array("open", "high", "low", "close"))
    assert rows_of(prices) == [([1, None, None, None],), ([2, 3, 4, 5],)]
