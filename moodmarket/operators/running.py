"""Running aggregates and as-of joins that split each group across tasks to avoid skew."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.time import HOUR, shift_timestamp, time_bucket_index, utc_date

Combiner = Callable[[Column | str], Column]
"""An aggregate function that can merge its own partial results: `F.sum`, `F.min` or `F.max`."""


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    chunk: Column,
    combiners: Mapping[str, Combiner],
) -> DataFrame:
    """Replace each column in `combiners` with its running aggregate per group, through the current `order_col` value.

    Equivalent to an ordered window per group, but each window partition covers only one `chunk`. Earlier chunks are
    pre-aggregated to one total each, and their combined result enters the window as an extra first row.
    `chunk` must be non-decreasing in `order_col`, and `order_col` must not be null.
    """
    chunked = df.withColumn("_chunk", chunk)
    totals = chunked.groupBy(*group_cols, "_chunk").agg(
        *[combine(name).alias(name) for name, combine in combiners.items()]
    )
    prior_chunks = (
        Window.partitionBy(*group_cols)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = totals.withColumns(
        {name: combine(name).over(prior_chunks) for name, combine in combiners.items()}
    )
    running_window = Window.partitionBy(*group_cols, "_chunk").orderBy(
        F.asc_nulls_first(order_col)
    )
    return (
        chunked.unionByName(prefix_totals, allowMissingColumns=True)
        .withColumns(
            {
                name: combine(name).over(running_window)
                for name, combine in combiners.items()
            }
        )
        .filter(F.isnotnull(order_col))
        .drop("_chunk")
    )


def running_open_close(candles: DataFrame, chunk_width: timedelta = HOUR) -> DataFrame:
    """Return the day's first non-null open and latest non-null close as of each candle. Expects deduplicated input."""
    timestamped = candles.select(
        "symbol",
        "timestamp",
        utc_date("timestamp").alias("event_date"),
        *[
            F.when(F.isnotnull(price), F.struct("timestamp", price)).alias(price)
            for price in ("open", "close")
        ],
    )
    chunk = time_bucket_index("timestamp", chunk_width)
    filled = with_running_aggregates(
        timestamped,
        ["symbol", "event_date"],
        "timestamp",
        chunk,
        {"open": F.min, "close": F.max},
    )
    return filled.select(
        "symbol",
        "timestamp",
        "event_date",
        F.col("open.open").alias("open_price"),
        F.col("close.close").alias("close_price"),
    )


def join_quotes_as_of(
    df: DataFrame,
    time_col: str,
    quotes: DataFrame,
    offsets: Mapping[str, timedelta],
    max_age: timedelta,
    chunk_width: timedelta = HOUR,
) -> DataFrame:
    """Add one column per entry in `offsets` with the symbol's latest quote as of `time_col` plus that offset.

    `quotes` must have one `price` per `symbol` and `timestamp`. Each new column is a struct of `timestamp` and
    `price`, or null if the latest quote is older than `max_age`.

    To avoid a range join, the distinct lookup times are unioned with the quotes and forward-filled. The results
    are then joined back with at most one match per input row.
    """
    lookup_times = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"), shift_timestamp(time_col, offset).alias("at")
            )
            for name, offset in offsets.items()
        ]
    )
    lookups = (
        df.select("symbol", time_col)
        .distinct()
        .select("symbol", time_col, F.inline(lookup_times))
    )
    quote_events = quotes.select(
        "symbol",
        F.col("timestamp").alias("at"),
        F.struct("timestamp", "price").alias("quote"),
    )
    timeline = lookups.unionByName(quote_events, allowMissingColumns=True)
    filled = with_running_aggregates(
        timeline,
        ["symbol"],
        "at",
        time_bucket_index("at", chunk_width),
        {"quote": F.max},
    )
    matched_quotes = (
        filled.filter(
            F.isnotnull("name")
            & (F.col("quote.timestamp") >= shift_timestamp("at", -max_age))
        )
        .groupBy("symbol", time_col)
        .agg(*[_aggregate_offset_quote(name) for name in offsets])
    )
    return df.join(matched_quotes, ["symbol", time_col], "left")


def _aggregate_offset_quote(name: str) -> Column:
    """Aggregate the quote matched for one offset, field by field because aggregating a struct would force a sort."""
    timestamp, price = (
        F.max(F.when(F.col("name") == name, F.col("quote")[field]))
        for field in ("timestamp", "price")
    )
    return F.when(
        timestamp.isNotNull(),
        F.struct(timestamp.alias("timestamp"), price.alias("price")),
    ).alias(name)
