"""Tests for the timestamp, price change, direction and statistics column functions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from moodmarket.functions.literals import create_literal_df
from moodmarket.functions.market import (
    aligned_flag,
    pct_change,
    price_direction,
    sentiment_direction,
)
from moodmarket.functions.stats import pearson
from moodmarket.functions.time import (
    DAY,
    from_epoch_seconds,
    parse_iso_timestamp,
    shift_timestamp,
    time_bucket_index,
    utc_date,
)
from moodmarket.sources.landing import format_run_name
from tests.compare import rows_of
from tests.helpers import at, naive_timestamp


def evaluate_column(spark, column):
    return rows_of(spark.range(1).select(column))[0][0]


@pytest.mark.parametrize(
    ("start", "end", "change"),
    [
        (100, 101.005, 1.01),
        (100, 98.995, -1.01),
        (200, 200.01, 0.01),
        (110, 109.999, 0.0),
        (-10, -5, -50),
        (0, 1, None),
        (None, 1, None),
        (1, None, None),
        (1e-20, 1e20, 1e42),
    ],
)
def test_price_change(spark, start, end, change):
    result = evaluate_column(
        spark, pct_change(F.lit(start).cast("double"), F.lit(end).cast("double"))
    )
    assert repr(result) == repr(change and float(change))


@pytest.mark.parametrize(
    ("positive", "negative", "change", "verdict"),
    [
        (2, 1, 0.01, ("positive_day", "positive_day", 1)),
        (1, 2, -3.0, ("negative_day", "negative_day", 1)),
        (2, 1, -3.0, ("positive_day", "negative_day", 0)),
        (1, 1, 0.0, ("neutral_day", "price_flat", 0)),
        (2, 1, None, ("positive_day", "price_flat", 0)),
        (None, None, 1.0, ("neutral_day", "positive_day", 0)),
    ],
)
def test_directions_and_alignment(spark, positive, negative, change, verdict):
    pos = F.lit(positive).cast("bigint")
    neg = F.lit(negative).cast("bigint")
    pct = F.lit(change).cast("double")
    result = spark.range(1).select(
        sentiment_direction(pos, neg), price_direction(pct), aligned_flag(pos, neg, pct)
    )
    assert rows_of(result) == [verdict]


@pytest.mark.parametrize(
    ("text", "instant"),
    [
        ("2025-06-02T01:00:00.250Z", naive_timestamp("06-02 01:00:00.250")),
        ("2025-06-02T01:00:00.000+02:00", naive_timestamp("06-01 23:00")),
        ("2025-06-02T01:00:00-0530", naive_timestamp("06-02 06:30")),
        ("2025-06-02T01:00:00", naive_timestamp("06-02 01:00")),
        ("2025-06-02T01:00+01", naive_timestamp("06-02 00:00")),
        ("2025-02-30T01:00:00Z", None),
        ("2025-06-02T01:00:00Z\n", None),
        ("2025", None),
        ("12:30", None),
        ("now", None),
        ("", None),
    ],
)
def test_parse_iso_timestamp(spark, text, instant):
    assert evaluate_column(spark, parse_iso_timestamp(F.lit(text))) == instant


def test_utc_date_uses_utc_midnight_before_and_after_epoch(spark):
    assert evaluate_column(spark, utc_date(F.lit(at("06-02")))) == date(2025, 6, 2)
    assert evaluate_column(
        spark, utc_date(F.lit(datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)))
    ) == date(1969, 12, 31)


def test_daylight_saving_does_not_affect_shifts_or_run_names(spark):
    assert evaluate_column(
        spark, shift_timestamp(F.lit(at("03-09")), DAY)
    ) == naive_timestamp("03-10")
    repeated_hour = create_literal_df(
        spark, [(at("11-02 05:30"),), (at("11-02 06:30"),)], "run timestamp"
    )
    assert rows_of(repeated_hour.select(format_run_name("run"))) == [
        ("20251102_053000",),
        ("20251102_063000",),
    ]


@pytest.mark.parametrize("seconds", [float("nan"), float("inf"), 1e300])
def test_invalid_epoch_seconds_return_null(spark, seconds):
    assert evaluate_column(spark, from_epoch_seconds(F.lit(seconds))) is None


def test_time_bucket_width_must_be_whole_seconds(spark):
    with pytest.raises(ValueError, match="whole seconds"):
        time_bucket_index("timestamp", timedelta(milliseconds=500))


@pytest.mark.parametrize(
    ("points", "correlation"),
    [
        ([(1, 2), (2, 4), (3, 6)], 1),
        ([(1, 1), (2, 3), (3, 2)], 0.5),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], None),
        ([(1, 2), (2, 4)], None),
    ],
)
def test_correlation_is_null_where_undefined(spark, points, correlation):
    result = (
        create_literal_df(spark, points, "x double, y double")
        .agg(pearson("x", "y"))
        .first()[0]
    )
    assert result == pytest.approx(correlation)
