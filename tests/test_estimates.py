"""Tests that sketch and bootstrap estimates stay within their documented error bounds."""

import math
from itertools import accumulate

import pytest

from moodmarket.analytics import evidence
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries import equivalent_sql
from moodmarket.queries.buzz import approx_distinct_posts
from moodmarket.queries.evidence import alignment_bootstrap
from moodmarket.queries.prices import approx_return_quantiles
from moodmarket.queries.text import approx_frequent_words
from tests.compare import connect_duckdb, rows_of


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_sql(folder, query_name):
    with connect_duckdb(folder) as conn:
        return conn.sql(equivalent_sql(query_name)).fetchall()


def test_approx_distinct_posts_are_within_five_percent_at_every_grouping_level(
    spark, folder
):
    exact = run_exact_sql(folder, "exact_distinct_posts")
    estimates = {
        (row[1], row[2]): row for row in rows_of(approx_distinct_posts(spark, folder))
    }
    levels = {
        (False, False): "channel_week",
        (False, True): "channel",
        (True, False): "week",
        (True, True): "all",
    }
    assert len(estimates) == len(exact)
    for channel, week, expected_row_count, distinct_count in exact:
        level, _, _, row_count, estimate = estimates[channel, week]
        assert (level, row_count) == (
            levels[channel is None, week is None],
            expected_row_count,
        )
        assert estimate == pytest.approx(distinct_count, rel=0.05)


def test_approx_quantiles_are_observed_returns_within_half_percent_rank_error(
    spark, folder
):
    returns = dict(run_exact_sql(folder, "sorted_candle_returns"))
    estimates = rows_of(approx_return_quantiles(spark, folder))
    assert len(estimates) == 7 * len(returns)
    assert [(row[0], row[3]) for row in estimates] == sorted(
        (row[0], row[3]) for row in estimates
    )
    for symbol, percentile, count, value in estimates:
        min_rank = math.floor((percentile - 0.5) * count / 100)
        max_rank = math.ceil((percentile + 0.5) * count / 100)
        assert count == len(returns[symbol])
        assert value in returns[symbol][max(min_rank, 1) - 1 : max_rank]


def test_approx_frequent_words_includes_heavy_hitters_and_excludes_rare_words(
    spark, folder
):
    exact = run_exact_sql(folder, "exact_word_counts")
    estimates = {
        row[:2]: row[2:] for row in rows_of(approx_frequent_words(spark, folder))
    }
    assert estimates.keys() >= {
        (label, word) for label, word, count, total in exact if count >= 0.005 * total
    }
    assert estimates.keys() <= {
        (label, word) for label, word, count, total in exact if count >= 0.004 * total
    }
    for label, word, count, total in exact:
        if (label, word) in estimates:
            assert estimates[label, word] == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )


def test_bootstrap_intervals_match_binomial_distribution(spark, folder):
    intervals = rows_of(alignment_bootstrap(spark, folder))
    for (symbol, days, rate), interval in zip(
        run_exact_sql(folder, "mentioned_symbol_rates"), intervals, strict=True
    ):
        cdf = list(
            accumulate(
                math.comb(days, k) * rate**k * (1 - rate) ** (days - k)
                for k in range(days + 1)
            )
        )
        bounds = [
            100 * sum(probability < p for probability in cdf) / days
            for p in (0.01, 0.05, 0.95, 0.99)
        ]
        assert interval[:3] == (symbol, days, pytest.approx(100 * rate))
        assert (
            bounds[0] <= interval[3] <= bounds[1]
            and bounds[2] <= interval[4] <= bounds[3]
        )


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    fact = Snapshot(spark, awkward_dir).fact
    baseline = rows_of(evidence.alignment_bootstrap(fact, resamples=20))
    assert (
        rows_of(evidence.alignment_bootstrap(fact.repartition(7), resamples=20))
        == baseline
    )
    assert rows_of(evidence.alignment_bootstrap(fact, resamples=20, seed=1)) != baseline
