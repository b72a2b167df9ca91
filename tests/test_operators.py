"""Compare skew-resistant operators with brute-force results on random data where one key has at least 1/3 of rows."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.dedup import keep_first, keep_last
from moodmarket.operators.pairs import explode_ordered_pairs
from moodmarket.operators.ranking import top_per_group
from moodmarket.operators.running import (
    join_quotes_as_of,
    with_running_aggregates,
    running_open_close,
)
from tests.compare import sort_rows, rows_of
from tests.helpers import at, make_candle, make_input_table


@pytest.fixture
def rows():
    rng = random.Random(1)
    positions = rng.sample(range(-500, 500), 300)
    return [
        (rng.choice(["hot", rng.choice("abcdefg")]), pos, rng.choice([None, *range(9)]))
        for pos in positions
    ]


def table(spark, rows):
    return create_literal_df(spark, rows, "name string, place bigint, value bigint")


def test_deduplication_keeps_one_full_row_per_key(spark, rows):
    ordered = sorted(rows, key=lambda row: row[1])
    assert rows_of(keep_last(table(spark, rows), ["name"], "place")) == sort_rows(
        {r[0]: r for r in ordered}.values()
    )
    first_by_key = {row[0]: row for row in reversed(ordered)}
    assert rows_of(keep_first(table(spark, rows), ["name"], "place")) == sort_rows(
        first_by_key.values()
    )


@pytest.mark.parametrize("chunk_width", [1, 37, 10_000])
@pytest.mark.parametrize(("combiner", "plain"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates_are_independent_of_chunk_width(
    spark, rows, chunk_width, combiner, plain
):
    rows = [(name, pos // 5, value) for name, pos, value in rows]
    expected = []
    for name, pos, _ in rows:
        values = [
            row[2]
            for row in rows
            if row[0] == name and row[1] <= pos and row[2] is not None
        ]
        expected.append((name, pos, plain(values) if values else None))
    result = with_running_aggregates(
        table(spark, rows),
        ["name"],
        "place",
        F.floor(F.col("place") / chunk_width),
        {"value": combiner},
    )
    assert rows_of(result) == sort_rows(expected)


def test_close_is_forward_filled_within_each_day(spark):
    prices = [
        ("06-02 01:00", None, 10),
        ("06-02 09:00", 0, None),
        ("06-02 23:59", 5, 30),
        ("06-03", None, None),
    ]
    candles = make_input_table(
        spark, "candles", [make_candle(1, *row) for row in prices]
    )
    filled = rows_of(running_open_close(candles))
    assert [row[3:] for row in filled] == [(None, 10), (0, 10), (0, 30), (None, None)]


@pytest.mark.parametrize("chunk_width", [timedelta(minutes=10), timedelta(days=30)])
def test_as_of_join_matches_brute_force(spark, rows, chunk_width):
    step = timedelta(minutes=10)
    max_age = timedelta(hours=1)
    offsets = {"now": timedelta(0), "before": -3 * step}
    quotes = [
        (name, at("06-02") + pos * step, float(pos)) for name, pos, _ in rows[:150]
    ]
    lookups = [(pos, name, at("06-02") + pos // 4 * 4 * step) for name, pos, _ in rows]

    def get_price_as_of(symbol, time):
        recent = [
            quote
            for quote in quotes
            if quote[0] == symbol and time - max_age <= quote[1] <= time
        ]
        return max(recent)[2] if recent else None

    null_key_lookups = [(998, "hot", None), (999, None, at("06-02"))]
    result = join_quotes_as_of(
        create_literal_df(
            spark, lookups + null_key_lookups, "id int, symbol string, t timestamp"
        ),
        "t",
        create_literal_df(
            spark, quotes, "symbol string, timestamp timestamp, price double"
        ),
        offsets,
        max_age,
        chunk_width,
    )
    expected = [
        (id_, *[get_price_as_of(symbol, time + offset) for offset in offsets.values()])
        for id_, symbol, time in lookups
    ]
    assert rows_of(result.select("id", "now.price", "before.price")) == [
        *sort_rows(expected),
        (998, None, None),
        (999, None, None),
    ]


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_per_group_with_and_without_salting(spark, limit):
    df = spark.range(4000).select(
        F.least(F.col("id") % 5, F.lit(2)).alias("name"), "id"
    )
    group_ids = {
        name: [number for number in range(3999, -1, -1) if min(number % 5, 2) == name]
        for name in range(3)
    }
    expected = [
        (name, id_, rank)
        for name, ids in group_ids.items()
        for rank, id_ in enumerate(ids[:limit], 1)
    ]
    assert rows_of(top_per_group(df, ["name"], [F.desc("id")], limit)) == sort_rows(
        expected
    )


def test_each_pair_appears_once(spark):
    df = create_literal_df(
        spark, [(["a", "b", "c"],), (["d"],), ([],), (None,)], "items array<string>"
    )
    assert rows_of(explode_ordered_pairs(df, "items")) == [
        ("a", "b"),
        ("a", "c"),
        ("b", "c"),
    ]
