"""Check reports against hand-calculated results at and near their thresholds. All data is synthetic."""

import math
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmarket.analytics import (
    alignment,
    buzz,
    collection,
    evidence,
    health,
    network,
    prices,
    returns,
    vocabulary,
)
from moodmarket.analytics.executive import executive_report
from moodmarket.feeds import POSTS, PRICES
from moodmarket.functions.literals import create_literal_df
from moodmarket.operators import dimensions, gold
from moodmarket.operators.lines import find_type_mismatches
from moodmarket.operators.refine import (
    enrich_posts,
    deduplicate_by_arrival,
    project_posts,
)
from moodmarket.queries.collection import union_post_feeds
from moodmarket.settings import ASSETS, KEYWORDS, LEXICON
from moodmarket.sources.inputs import assets_table
from moodmarket.streaming.views import sliding_mentions_job
from tests.compare import assert_same_rows, rows_of
from tests.helpers import at, make_candle, day, make_input_table, naive_timestamp, post


def june_date(day_number):
    return day("05-31") + timedelta(day_number)


def fact(spark, *rows):
    """Build the fact table from `(symbol, day of June, positive mentions, negative mentions, percent change)` rows."""
    schema = (
        "symbol string, event_date date, positive_mentions long, negative_mentions long, neutral_mentions long, "
        "total_mentions long, open_price double, close_price double, price_change_pct double"
    )
    daily_rows = [
        (symbol, june_date(n), pos, neg, 0, pos + neg, None, None, change)
        for symbol, n, pos, neg, change in rows
    ]
    return gold.to_fact(create_literal_df(spark, daily_rows, schema))


def posts(spark, *rows):
    """Build silver posts from `(title, time)` rows, each with an optional keyword."""
    landing_df = make_input_table(
        spark, "posts", [post(i, str(i), *row) for i, row in enumerate(rows)]
    )
    return enrich_posts(
        project_posts(deduplicate_by_arrival(landing_df, POSTS)), KEYWORDS, LEXICON
    )


def candles(spark, *rows):
    """Build landing candles in arrival order from `(time, open, close)` rows, each with an optional symbol."""
    return make_input_table(
        spark, "candles", [make_candle(i, *row) for i, row in enumerate(rows)]
    )


def assert_rows(df, *expected):
    assert_same_rows(rows_of(df), list(expected))


def test_surge_requires_week_of_history_ten_posts_and_at_least_three_times_mean(spark):
    cases = {
        "EXACT": (1, 28, 12),
        "BELOW": (1, 29, 12),
        "YOUNG": (2, 1, 50),
        "NINE": (1, 1, 9),
        "SILENT": (0, 99, 10),
        "UNKNOWN": (1, 1, 50),
    }
    rows = [
        row
        for symbol, (first_day, prior, current) in cases.items()
        for row in ((symbol, first_day, prior, 0, 0), (symbol, 8, 5, current - 5, 0))
    ]
    assert_rows(
        buzz.surges(fact(spark, *rows)),
        ("EXACT", june_date(8), 12, 28, "negative_day"),
        ("SILENT", june_date(8), 10, 0, "neutral_day"),
    )


def test_sentiment_swing_requires_seven_days_nonzero_variance_and_z_score_of_three(
    spark,
):
    baseline = [10, 10, 10, 12, 14, 14, 14]
    cases = {
        "UP": (baseline, 18),
        "DOWN": (baseline, 6),
        "NEAR": (baseline, 17),
        "SIX": (baseline[1:], 99),
        "FLAT": ([5] * 7, 99),
    }
    rows = [
        (symbol, 2 * n + 1, net, 0, 0)
        for symbol, (history, _) in cases.items()
        for n, net in enumerate(history)
    ]
    rows += [(symbol, 15, net, 0, 0) for symbol, (_, net) in cases.items()]
    rows.append(("UP", 0, 1000, 0, 0))
    assert_rows(
        buzz.mood_swings(fact(spark, *rows)),
        ("UP", june_date(15), 18, 12, 2, 3),
        ("DOWN", june_date(15), 6, 12, 2, -3),
    )


def test_streak_ends_on_missing_or_unaligned_day_but_not_on_direction_change(spark):
    up = (1, 0, 1.0)
    down = (0, 2, -1.0)
    divergent = (1, 0, -1.0)
    days = {2: up, 3: down, 4: up, 6: up, 7: up, 8: divergent, 9: up}
    streaks = alignment.streaks(
        fact(spark, *[("A", n, *row) for n, row in days.items()], ("B", 10, *up))
    )
    assert_rows(
        streaks,
        ("A", june_date(2), june_date(4), 3, 2, 4),
        ("A", june_date(6), june_date(7), 2, 2, 2),
    )


def test_divergences_tie_at_two_decimals_and_are_counted_in_daily_summary(spark):
    rows = [
        ("a", 2, 3, 0, -0.1),
        ("B", 2, 0, 1, 0.3),
        ("C", 2, 1, 1, 9),
        ("D", 2, 3, 0, 0),
        ("E", 2, 0, 1, -1),
    ]
    fact_df = fact(spark, *rows, ("F", 2, 0, 0, None), ("F", 3, 0, 0, 1))
    assert_rows(
        alignment.divergences(fact_df),
        ("B", june_date(2), "bearish_but_rose", -1, 0.3, 0.3, 1),
        ("a", june_date(2), "bullish_but_fell", 3, -0.1, 0.3, 2),
    )
    assert_rows(
        alignment.daily_summary(fact_df),
        (june_date(2), 6, 5, 1, 2, 100 / 6, 10, "D"),
        (june_date(3), 1, 0, 0, 0, 0, 0, None),
    )


def test_rolling_window_spans_seven_calendar_days(spark):
    signals = alignment.rolling_signals(
        fact(
            spark,
            ("A", 2, 3, 1, 1),
            ("A", 8, 0, 1, 3),
            ("A", 9, 0, 0, None),
            ("A", 20, 0, 0, None),
        )
    )
    assert_rows(
        signals.select(signals.columns[-6:]),
        (1, 4, 0.5, 1, None, 100),
        (2, 5, 0.2, 2, math.sqrt(2), 50),
        (2, 1, -1, 3, None, 0),
        (1, 0, None, None, None, 0),
    )


def test_rank_correlation_uses_average_rank_for_ties(spark):
    fact_df = fact(
        spark,
        ("A", 2, 0, 1, 0),
        ("A", 3, 1, 0, 1),
        ("A", 4, 2, 0, 5),
        ("A", 5, 0, 0, 7),
        ("A", 6, 1, 0, None),
    )
    assert_rows(
        evidence.sentiment_return_correlation(fact_df),
        ("A", 3, math.sqrt(3 / 7), math.sqrt(3) / 2),
    )


def test_positive_lag_pairs_sentiment_with_later_return(spark):
    fact_df = fact(
        spark,
        ("A", 2, 1, 0, 7),
        ("A", 3, 0, 1, 2),
        ("A", 4, 1, 1, -2),
        ("A", 5, 0, 0, 0),
    )
    assert_rows(
        evidence.lead_lag_correlation(fact_df).filter("lag_days = 1"), ("A", 1, 3, 1)
    )


def test_alignment_significance_returns_exact_and_adjusted_p_values(spark):
    def make_aligned_rows(symbol, days_per_direction):
        return [
            (symbol, n, n % 2, 1 - n % 2, n % 2 - 0.5)
            for n in range(2 * days_per_direction)
        ]

    result = evidence.alignment_significance(
        fact(
            spark,
            *make_aligned_rows("A", 3),
            *make_aligned_rows("B", 2),
            ("C", 2, 1, 0, 1),
            ("D", 2, 1, 1, 1),
        )
    )
    assert_rows(
        result,
        ("A", 3, 0, 0, 3, 1 / 20, 3 / 20),
        ("B", 2, 0, 0, 2, 1 / 6, 1 / 4),
        ("C", 1, 0, 0, 0, 1, 1),
    )


def test_regression_recovers_exact_coefficients_from_ten_days(spark):
    rows = [("ETH", n, 0, 0, n * n) for n in range(10)]
    rows += [
        ("BTC", n, n % 2, 1 - n % 2, 1 + 2 * n * n + 3 * (2 * (n % 2) - 1))
        for n in range(10)
    ]
    factors_df = evidence.build_daily_factors(
        fact(spark, *rows, ("untracked", 1, 1, 0, 50)), assets_table(spark, ASSETS)
    )
    assert_rows(
        evidence.fit_market_factor_regression(factors_df), ("BTC", 10, 1, 2, 3, 1)
    )
    assert_rows(evidence.fit_market_factor_regression(factors_df.filter("market > 0")))


def test_backtest_uses_only_previous_calendar_day_signal(spark):
    fact_df = fact(
        spark,
        ("A", 2, 1, 0, 5),
        ("A", 3, 0, 1, -2),
        ("A", 4, 1, 0, -3),
        ("A", 5, 1, 0, -0.5),
        ("A", 7, 0, 0, 9),
    )
    assert_rows(returns.backtest(fact_df), ("A", 5, 3, 1, 0.5, 8.5, 2))


def test_event_study_window_spans_three_days_before_and_after(spark):
    events = create_literal_df(
        spark,
        [(symbol, june_date(10), "up") for symbol in "ABC"],
        "symbol string, event_date date, sentiment_direction string",
    )
    changes = [
        ("A", 6, 9),
        ("A", 7, -1),
        ("A", 10, None),
        ("A", 13, 1),
        ("B", 13, 0),
        ("C", 13, 8),
        ("A", 14, 9),
    ]
    daily_df = fact(
        spark, *[(symbol, n, 0, 0, change) for symbol, n, change in changes]
    ).drop("sentiment_direction")
    assert_rows(
        returns.run_event_study(events, daily_df),
        ("up", -3, 1, 0, -1, -1),
        ("up", 3, 3, 2, 3, 1),
    )


def test_forward_returns_use_prices_at_most_24_hours_old(spark):
    posts_df = posts(
        spark, ("rally", "06-02"), ("crash", "06-03"), (None, "06-03 00:00:01")
    )
    candles_df = candles(
        spark, ("06-02", 10, 1), ("06-02 23:00", 0, 1), ("06-04", 12, 1)
    )
    assert_rows(
        returns.compute_forward_returns(posts_df, candles_df).drop("symbol"),
        ("0", "positive", 10, 10, 0),
        ("1", "negative", 10, 12, 20),
        ("2", None, None, 12, None),
    )


def test_intraday_and_channel_alignment_follow_daily_alignment_rules(spark):
    posts_df = posts(
        spark,
        ("rally", "06-02 03:59:59"),
        ("rally", "06-02 04:00"),
        ("hello", "06-03"),
        ("rally", "06-09"),
    )
    candles_df = candles(
        spark, ("06-02 01:00", 10, 11), ("06-02 04:00", 20, 15), ("06-03", 1, 2)
    )
    assert_rows(
        alignment.intraday_alignment(posts_df, candles_df).drop("symbol"),
        (naive_timestamp("06-02"), 1, 0, 1, 10, 1),
        (naive_timestamp("06-02 04:00"), 1, 0, 1, -25, 0),
        (naive_timestamp("06-03"), 0, 0, 1, 100, 0),
    )
    assert_rows(
        alignment.channel_alignment(posts_df, gold.daily_prices(candles_df)),
        ("Bitcoin", 3, 2, 1, 1, 50),
    )


def test_star_join_keeps_unmatched_rows_and_slices_label_them_none(spark):
    joined_df = dimensions.star_join(
        fact(spark, ("BTC", 7, 2, 0, 1), ("btc", 400, 0, 0, 0)),
        dimensions.dim_symbol(assets_table(spark, ASSETS)),
        dimensions.dim_date(spark, june_date(1), june_date(30)),
        dimensions.dim_sentiment_direction(spark),
    )
    assert_rows(
        joined_df.select(
            "symbol", "coin_name", "weekday_name", "is_weekend", "sentiment_label"
        ),
        ("BTC", "Bitcoin", "Saturday", True, "Positive"),
        ("btc", None, None, None, "Neutral"),
    )
    assert_rows(
        alignment.slice_fact(joined_df, ["is_weekend"]).select(
            "slice_value", "days", "total_mentions", "alignment_pct"
        ),
        ("true", 1, 2, 100),
        ("(none)", 1, 0, 0),
        ("all", 2, 2, 50),
    )


def test_executive_report_includes_same_day_surge_and_divergence_and_unpriced_surges(
    spark,
):
    fact_df = fact(spark, ("BTC", 2, 1, 0, 1), ("BTC", 9, 10, 0, -2))
    sentiment = fact_df.union(
        fact(spark, ("NEW", 2, 1, 0, None), ("NEW", 9, 5, 5, None))
    ).select(fact_df.columns[:6])
    daily_prices = fact_df.select(*gold.DAY_KEY, "price_change_pct")
    symbols = assets_table(spark, ASSETS)
    assert_rows(
        executive_report(
            fact_df,
            sentiment,
            daily_prices,
            symbols,
            dimensions.dim_sentiment_direction(spark),
        ),
        ("alignment", june_date(2), None, None, 1, None, None, 100),
        ("alignment", june_date(9), None, None, 10, None, None, 0),
        ("divergence", june_date(9), "BTC", "Bitcoin", 10, "Positive", -2, 50),
        ("surge", june_date(9), "BTC", "Bitcoin", 10, "Positive", -2, 50),
        ("surge", june_date(9), "NEW", None, 10, "Neutral", None, None),
    )


def test_asset_correlation_requires_twenty_overlapping_days(spark):
    changes = {
        "BTC": range(20),
        "ETH": range(0, 40, 2),
        "SOL": range(0, -20, -1),
        "ADA": range(19),
        "other": range(20),
    }
    fact_df = fact(
        spark,
        *[
            (symbol, n, 0, 0, change)
            for symbol in changes
            for n, change in enumerate(changes[symbol])
        ],
    )
    correlations = prices.return_correlations(fact_df, assets_table(spark, ASSETS))
    assert_rows(
        correlations,
        ("BTC", "ETH", 20, 1),
        ("BTC", "SOL", 20, -1),
        ("ETH", "SOL", 20, -1),
    )
    groups = network.find_correlated_groups(correlations, assets_table(spark, ASSETS))
    assert_rows(
        groups.filter("group_size > 1 OR symbol = 'SOL'"),
        ("BTC", "BTC", 2),
        ("ETH", "BTC", 2),
        ("SOL", "SOL", 1),
    )


def test_price_resampling_lookbacks_and_gap_detection(spark):
    candles_df = candles(
        spark,
        ("06-29 23:00", 1, 2),
        ("06-30", None, 4),
        ("06-30 01:00", 5, None),
        ("07-03", 7, 8),
    )
    assert_rows(
        prices.resample(candles_df)
        .filter("grain != 'day'")
        .select("grain", "period_start", "open", "close", "candle_count"),
        ("week", june_date(23), 1, 2, 1),
        ("week", june_date(30), 5, 8, 3),
        ("month", june_date(1), 1, 4, 3),
        ("month", day("07-01"), 7, 8, 1),
    )
    summary = prices.summarize_lookbacks(candles_df, at("06-30 23:00"), [1, "max"])
    assert_rows(
        summary.select("lookback", "candle_count", "open_price"),
        ("1", 2, 5),
        ("max", 3, 1),
    )
    assert_rows(
        health.price_day_gaps(candles_df), ("BTC", day("07-01"), day("07-02"), 2)
    )


def test_spike_exceeds_ten_times_price_and_correction_can_flip_daily_direction(spark):
    candles_df = candles(
        spark,
        ("06-02", 20, 19),
        ("06-03", 19, 19),
        ("06-02", 20, 21),
        ("06-03", 38, 38),
    )
    assert_rows(
        health.find_anomalous_candles(candles_df).filter("spike").select("open"), (19,)
    )
    assert_rows(
        health.compute_correction_impact(candles_df), ("BTC", june_date(2), -5, 5, True)
    )


def test_reports_reconcile_with_landing_row_counts(spark):
    landing_df = candles(
        spark,
        ("08-31", 1, 1),
        ("08-30 23:59:59", 1, None),
        ("08-31", None, 1),
        (None, 1, 1),
    )
    assert_rows(
        health.build_run_report(landing_df, PRICES),
        ("prices", naive_timestamp("09-01"), 4, 1, 2, 1, 1, 2),
    )
    assert_rows(
        collection.compute_arrival_delays(landing_df, PRICES), ("prices", 1, 2, 1)
    )


def test_unpriced_sentiment_is_classified_by_reason(spark):
    mentions = fact(
        spark,
        *[
            (symbol, n, 1, 0, 0)
            for symbol, n in (("A", 1), ("A", 2), ("A", 3), ("B", 2), ("UNKNOWN", 2))
        ],
    )
    unpriced_df = health.find_unpriced_sentiment(
        mentions, fact(spark, ("A", 3, 0, 0, 0)), june_date(1)
    )
    assert_rows(
        unpriced_df.select("symbol", "reason"),
        ("A", "missing_day"),
        ("B", "never_priced"),
        ("UNKNOWN", "unknown_symbol"),
    )


def test_multi_year_date_spine_contains_each_date_once(spark):
    backdated_df = posts(spark, ("a", "06-02")).withColumn(
        "event_date_reddit", F.date_sub("event_date_reddit", 800)
    )
    date_spine = collection.compute_calendar_coverage(
        backdated_df, candles(spark, ("06-02", 1, 1))
    )
    assert_rows(
        date_spine.selectExpr(
            "count(*)", "count(DISTINCT event_date)", "sum(posts)", "sum(candles)"
        ),
        (801, 801, 1, 1),
    )


def test_words_count_once_per_post_and_trending_requires_five_posts(spark):
    second_week_rows = [("Moon moon BTC ok steady", "06-09")] * 4 + [
        ("moon four eth btc", "06-15 23:59")
    ]
    posts_df = posts(spark, ("moon steady", "06-08 23:59"), *second_week_rows)
    assert_rows(
        vocabulary.trending_words(posts_df, KEYWORDS),
        (june_date(9), 1, "moon", 5, 1, 3),
    )
    assert_rows(
        vocabulary.word_cloud(posts_df, KEYWORDS, 2),
        ("BTC", 1, "moon", 6, 1),
        ("BTC", 2, "steady", 5, 5 / 6),
    )
    assert_rows(
        vocabulary.keyword_cooccurrence(posts_df, KEYWORDS),
        ("btc", "eth", 1, 5, 1, 6 / 5),
    )
    mentions = buzz.asset_mentions(posts_df, KEYWORDS).select(
        "symbol", "total_mentions", "shared_mentions"
    )
    assert_rows(mentions, ("BTC", 4, 0), ("BTC", 1, 1), ("ETH", 1, 1))


def test_post_is_counted_in_four_overlapping_sliding_windows(spark, warehouse):
    posts_df = posts(
        spark,
        ("rally", "06-02 05:59:59"),
        ("crash", "06-02 06:00"),
        ("rally", "06-02 06:00", "none"),
    )
    source = warehouse.append_table("source", posts_df.schema)
    source.append(posts_df)
    sliding_mentions_job(warehouse, source.read_stream()).catch_up()
    counts = {
        "06-01 06:00": (1, 1),
        "06-01 12:00": (2, 0),
        "06-01 18:00": (2, 0),
        "06-02": (2, 0),
        "06-02 06:00": (1, -1),
    }
    windows = [
        (
            "BTC",
            naive_timestamp(start),
            naive_timestamp(start) + timedelta(1),
            *counts[start],
        )
        for start in counts
    ]
    assert_rows(warehouse.table("sliding_mentions"), *windows)


def test_type_mismatches_include_only_values_coerced_to_null(spark):
    lines = [
        '{"n": "hidden", "t": "soon", "s": 1}',
        '{"n": 1.5}',
        '{"n": null, "t": "2025-06-02T00:00Z"}',
        '{"n": "cut',
    ]
    schema = StructType.fromDDL("n bigint, t timestamp, s string")
    mismatches = find_type_mismatches(
        create_literal_df(spark, enumerate(lines), "id int, line string"), schema
    )
    assert_rows(
        mismatches,
        (0, "n", "bigint", "hidden"),
        (0, "t", "timestamp", "soon"),
        (1, "n", "bigint", "1.5"),
    )


def test_union_post_feeds_preserves_all_records(spark, tmp_path):
    listing = ("a", "no keyword", at("06-02").timestamp(), "untracked", "", at("06-03"))
    make_input_table(spark, "listings", [listing] * 2).write.parquet(
        str(tmp_path / "listings.parquet")
    )
    landing_df = make_input_table(
        spark, "posts", [post(1, None, None, None), post(2, "a", "x", "06-04")]
    )
    landing_df.write.parquet(str(tmp_path / "posts.parquet"))
    assert_rows(
        union_post_feeds(spark, str(tmp_path)).select(
            "post_id", "created_utc", "keyword"
        ),
        *[("a", naive_timestamp("06-02"), None)] * 2,
        (None, None, "btc"),
        ("a", naive_timestamp("06-04"), "btc"),
    )
