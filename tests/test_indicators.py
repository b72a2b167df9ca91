"""Tests for the chunked technical indicators against a sequential reference implementation, using synthetic prices."""

import random
from datetime import timedelta
from itertools import accumulate, groupby, pairwise

import pytest

from moodmarket.analytics.indicators import technical_indicators
from moodmarket.functions.literals import create_literal_df
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries import prices
from tests.compare import assert_same_rows, rows_of
from tests.helpers import at


def exponential_moving_average(values, alpha):
    return list(accumulate(values, lambda acc, x: alpha * x + (1 - alpha) * acc))


def reference_indicators(candles, spans=(12, 26), period=14):
    valid_rows = [
        row
        for row in rows_of(candles.select("symbol", "timestamp", "close"))
        if (row[2] or 0) > 0
    ]
    for _, (*rows,) in groupby(valid_rows, key=lambda row: row[0]):
        closes = [row[2] for row in rows]
        deltas = [current - previous for previous, current in pairwise(closes)]
        gains, losses = (
            [
                0,
                *exponential_moving_average(
                    [max(sign * delta, 0) for delta in deltas], 1 / period
                ),
            ]
            for sign in (1, -1)
        )
        averages = [
            exponential_moving_average(closes, 2 / (span + 1)) for span in spans
        ]
        for index, (row, gain, loss, *emas) in enumerate(
            zip(rows, gains, losses, *averages, strict=True)
        ):
            yield *row, *emas, (
                100 * gain / (gain + loss) if index >= period and gain + loss else None
            )


@pytest.mark.parametrize(("spans", "period"), [((12, 26), 14), ((2, 500), 30)])
def test_multi_chunk_series_with_spikes_and_flat_periods_match_reference(
    spark, spans, period
):
    rng = random.Random(1)
    series = {
        "BTC": [
            rng.choice([None, 0, -1, 1e9, *[rng.uniform(90, 110)] * 300])
            for _ in range(4000)
        ],
        "btc": [5.0] * 20 + [6.0, 4.0] + [4.0] * 1500,
        "ONE": [1e-9],
    }
    times = [at("06-01") + timedelta(seconds=n * n) for n in range(4000)]
    rows = [
        (symbol, times[n], close)
        for symbol in series
        for n, close in enumerate(series[symbol])
    ]
    candles = create_literal_df(
        spark, rows, "symbol string, timestamp timestamp, close double"
    )
    assert_same_rows(
        rows_of(technical_indicators(candles, spans, period)),
        list(reference_indicators(candles, spans, period)),
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_technical_indicators_query_matches_reference(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = list(reference_indicators(Snapshot(spark, folder).silver_prices))
    assert_same_rows(rows_of(prices.technical_indicators(spark, folder)), expected)
