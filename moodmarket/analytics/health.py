"""Data quality reports on the source feeds and their impact on downstream layers."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.feeds import ARRIVAL_ID_COLUMN, PRICES, Feed
from moodmarket.functions.literals import sql_text
from moodmarket.functions.market import (
    PRICE_COLUMNS,
    earliest_non_null,
    latest,
    pct_change,
    price_direction,
)
from moodmarket.functions.time import DAY, shift_timestamp, utc_date
from moodmarket.operators.gold import DAY_KEY, filter_after_date
from moodmarket.operators.quality import violation_bitmask, drop_invalid, passes_rules
from moodmarket.operators.refine import deduplicate_by_arrival, tag_source
from moodmarket.settings import UNKNOWN_SYMBOL


def audit_layers(
    landed: DataFrame,
    feed: Feed,
    project_bronze: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Count passes and failures for each feed rule, by `table_name`. `project_bronze` selects the bronze columns.

    Raw rules apply to all landed rows; bronze and silver rules apply to each key's first valid arrival. The feed is
    scanned once: each row is reduced to bitmasks of its rule violations, and only those go through deduplication.
    """
    raw_rules, downstream_rules = (
        [
            (table, rule)
            for table, rules in feed.rules_by_table(*layers).items()
            for rule in rules
        ]
        for layers in (["raw"], ["bronze", "silver"])
    )
    raw = tag_source(landed, feed.source).withColumn(
        "breaks", violation_bitmask(feed.raw_rules)
    )
    first_valid_mask = F.min_by(
        violation_bitmask([rule for _, rule in downstream_rules]),
        F.expr(f"if(breaks = 0, {ARRIVAL_ID_COLUMN}, NULL)"),
    )
    failure_exprs = [
        f"sum(bit_get(breaks, {bit})) AS failed_{bit}" for bit in range(len(raw_rules))
    ]
    by_key = project_bronze(raw, [ARRIVAL_ID_COLUMN, "breaks"]).groupBy(*feed.key)
    key_stats = by_key.agg(
        F.count("*").alias("copies"),
        first_valid_mask.alias("kept"),
        *map(F.expr, failure_exprs),
    )
    count_exprs = [
        ("sum(copies)", f"sum(failed_{bit})") for bit in range(len(raw_rules))
    ]
    count_exprs += [
        ("count(kept)", f"sum(bit_get(kept, {bit}))")
        for bit in range(len(downstream_rules))
    ]
    row_exprs = [
        f"named_struct('table_name', {sql_text(table)}, 'rule_name', {sql_text(rule.name)}, 'action', '{rule.action}', "
        f"'passed', nvl({checked} - {failed}, 0), 'failed', nvl({failed}, 0))"
        for (table, rule), (checked, failed) in zip(
            raw_rules + downstream_rules, count_exprs, strict=True
        )
    ]
    return key_stats.selectExpr(f"inline(array({', '.join(row_exprs)}))")


def build_run_report(
    landed: DataFrame, feed: Feed, late_after: timedelta = DAY
) -> DataFrame:
    """Reconcile each landing run's rows as dropped, new or duplicate, and count late and quarantined rows."""
    is_valid = passes_rules(*feed.raw_rules)
    landed_counts = landed.groupBy("landed_at").agg(
        F.count("*").alias("landed_rows"),
        F.count_if(~is_valid).alias("dropped_rows"),
        F.count_if(is_valid & ~passes_rules(*feed.bronze_rules)).alias(
            "quarantined_rows"
        ),
    )
    is_late = F.col("landed_at") > shift_timestamp(feed.time_field, late_after)
    new_counts = (
        deduplicate_by_arrival(landed, feed)
        .groupBy("landed_at")
        .agg(F.count("*").alias("new_rows"), F.count_if(is_late).alias("late_rows"))
    )
    runs = landed_counts.join(new_counts, "landed_at", "left").fillna(0)
    return runs.select(
        F.lit(feed.name).alias("feed"),
        "landed_at",
        "landed_rows",
        "dropped_rows",
        "new_rows",
        (F.col("landed_rows") - F.col("dropped_rows") - F.col("new_rows")).alias(
            "repeated_rows"
        ),
        "late_rows",
        "quarantined_rows",
    )


def compute_correction_impact(landed_candles: DataFrame) -> DataFrame:
    """Find days whose price change would differ if each candle's latest version were used instead of its first."""
    versions = {"published": F.min_by, "corrected": F.max_by}
    prices = [
        agg_fn(price, ARRIVAL_ID_COLUMN).alias(f"{name}_{price}")
        for name, agg_fn in versions.items()
        for price in ("open", "close")
    ]
    changes = [
        pct_change(earliest_non_null(f"{name}_open"), latest(f"{name}_close")).alias(
            f"{name}_pct"
        )
        for name in versions
    ]
    candles = (
        drop_invalid(landed_candles, PRICES.raw_rules).groupBy(*PRICES.key).agg(*prices)
    )
    daily_changes = candles.groupBy(
        "symbol", utc_date("timestamp").alias("event_date")
    ).agg(*changes)
    published = F.col("published_pct")
    corrected = F.col("corrected_pct")
    affected_days = daily_changes.filter(~published.eqNullSafe(corrected))
    return affected_days.withColumn(
        "direction_changed", price_direction(published) != price_direction(corrected)
    )


def find_anomalous_candles(candles: DataFrame, spike_factor: float = 10) -> DataFrame:
    """Return candles with invalid prices or spikes, with one flag per anomaly type. Null prices are not flagged."""
    open_price, high, low, close_price = (F.col(price) for price in PRICE_COLUMNS)
    anomaly_checks: dict[str, Column] = {
        "non_positive": F.least(*PRICE_COLUMNS) <= 0,
        "inverted": high < low,
        "outside_range": (F.greatest(open_price, close_price) > high)
        | (F.least(open_price, close_price) < low),
        "spike": (open_price > 0)
        & (close_price > 0)
        & (high > spike_factor * F.greatest(open_price, close_price)),
    }
    flags = [
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in anomaly_checks.items()
    ]
    return candles.select(*PRICES.key, *PRICE_COLUMNS, *flags).filter(
        F.greatest(*anomaly_checks)
    )


def price_day_gaps(candles: DataFrame) -> DataFrame:
    """Find date ranges with no candles between each symbol's first and last candle."""
    days = candles.select("symbol", utc_date("timestamp").alias("day")).distinct()
    with_next_day = days.withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    )
    gaps = with_next_day.select(
        "symbol",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "day") - 1).alias("missing_days"),
    )
    return gaps.filter(F.col("missing_days") > 0)


def find_unpriced_sentiment(
    daily_sentiment: DataFrame, daily_prices: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return mentions after `cutoff` that the fact table drops because no price row matches, with the `reason`."""
    price_keys = daily_prices.select(*DAY_KEY, F.lit(True).alias("priced"))
    reason = (
        F.when(F.col("symbol") == UNKNOWN_SYMBOL, "unknown_symbol")
        .when(F.count("priced").over(Window.partitionBy("symbol")) == 0, "never_priced")
        .otherwise("missing_day")
    )
    joined = (
        filter_after_date(daily_sentiment, cutoff)
        .join(price_keys, list(DAY_KEY), "full")
        .withColumn("reason", reason)
    )
    return joined.filter(F.isnull("priced")).select(
        *DAY_KEY, "total_mentions", "reason"
    )


def classify_row_changes(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add a `change_type` to each row of `after`, relative to `before`: 'inserted', 'updated' or 'unchanged'."""
    values = F.struct(
        *[column for column in after.columns if column not in key_columns]
    )
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == values, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select(*key_columns, values.alias("before")), list(key_columns), "left"
    )
    return joined.select(*after.columns, change_type.alias("change_type"))
