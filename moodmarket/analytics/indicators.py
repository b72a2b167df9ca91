"""Trend and momentum indicators over each symbol's full history, without loading a whole series into one task.

Exponential smoothing is a linear recurrence, so it can be parallelized: each series is split into fixed-size chunks,
each chunk is smoothed from a zero initial state, and the decayed carry-over from earlier chunks is then added.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.time import HOUR, time_bucket_index
from moodmarket.operators.running import with_running_aggregates
from moodmarket.sources.location import materialize_to_parquet

# Within a chunk, the weights of the first and last values differ by at most this many orders of magnitude.
_CHUNK_LOG10_RANGE = 40
# Doubles span fewer orders of magnitude than this, so any contribution that decays further underflows to zero.
_DOUBLE_LOG10_RANGE = 650


def technical_indicators(
    candles: DataFrame, ema_spans: Sequence[int] = (12, 26), rsi_period: int = 14
) -> DataFrame:
    """Compute `ema_<span>` and `rsi_<period>` for each candle with a positive `close`. Expects deduplicated candles.

    The relative strength index is null for the first `rsi_period` candles, and until the price has moved.
    """
    if min(*ema_spans, rsi_period) < 2:
        raise ValueError("spans and the period must be at least 2")
    ema_alphas = {f"ema_{span}": 2 / (span + 1) for span in ema_spans}
    alphas = ema_alphas | dict.fromkeys(["gain", "loss"], 1 / rsi_period)
    chunk_size = int(_CHUNK_LOG10_RANGE / -math.log10(1 - max(alphas.values())))
    closes = candles.filter(F.col("close") > 0).select(
        "symbol", "timestamp", "close", F.lit(1).alias("number")
    )
    numbered = materialize_to_parquet(
        with_running_aggregates(
            closes,
            ["symbol"],
            "timestamp",
            time_bucket_index("timestamp", HOUR),
            {"number": F.sum},
        )
    )

    row_number = F.col("number")
    close = F.col("close")
    change = F.coalesce(close - F.col("previous"), F.lit(0.0))

    def apply_weight(value: Column, alpha: float, seed_row: int) -> Column:
        return value * F.when(row_number == seed_row, 1.0).otherwise(alpha)

    terms = {name: apply_weight(close, alpha, 1) for name, alpha in ema_alphas.items()}
    terms["gain"], terms["loss"] = (
        apply_weight(F.greatest(delta, F.lit(0.0)), 1 / rsi_period, 2)
        for delta in (change, -change)
    )
    smoothed = _compute_decayed_sums(
        _assign_chunks(numbered, chunk_size).withColumns(terms), alphas, chunk_size
    )
    rsi = F.when(
        row_number > rsi_period,
        F.try_divide(100 * F.col("gain"), F.col("gain") + F.col("loss")),
    )
    return smoothed.select(
        "symbol", "timestamp", "close", *ema_alphas, rsi.alias(f"rsi_{rsi_period}")
    )


def _assign_chunks(numbered: DataFrame, chunk_size: int) -> DataFrame:
    """Add `chunk`, the 1-based position `place`, and the `previous` close, using a one-row overlap between chunks."""
    current_chunk, next_row_chunk = (
        F.floor((F.col("number") - offset) / chunk_size) for offset in (1, 0)
    )
    return (
        numbered.withColumn(
            "chunk", F.explode(F.sequence(current_chunk, next_row_chunk))
        )
        .withColumn("place", F.col("number") - F.col("chunk") * chunk_size)
        .withColumn(
            "previous",
            F.lag("close").over(Window.partitionBy("symbol", "chunk").orderBy("place")),
        )
        .filter(F.col("place") > 0)
    )


def _compute_decayed_sums(
    chunked: DataFrame, alphas: Mapping[str, float], chunk_size: int
) -> DataFrame:
    """Replace each column in `alphas` with its per-symbol decayed sum, `y[t] = x[t] + (1 - alpha) * y[t - 1]`."""
    position = F.col("place")
    chunk_window = Window.partitionBy("symbol", "chunk").orderBy("place")

    def compute_local_sum(name: str) -> Column:
        decay_to_end = F.pow(F.lit(1 - alphas[name]), chunk_size - position)
        return F.sum(F.col(name) * decay_to_end).over(chunk_window) / decay_to_end

    def compute_carry(name: str) -> Column:
        chunk_decay = (1 - alphas[name]) ** chunk_size
        lookback_window = (
            Window.partitionBy("symbol")
            .orderBy("chunk")
            .rowsBetween(int(_DOUBLE_LOG10_RANGE / math.log10(chunk_decay)), 0)
        )
        return F.aggregate(
            F.collect_list(name).over(lookback_window),
            F.lit(0.0),
            lambda acc, x: acc * chunk_decay + x,
        )

    local_sums = chunked.withColumns({name: compute_local_sum(name) for name in alphas})
    carry_struct = F.struct(*[compute_carry(name).alias(name) for name in alphas])
    carries = local_sums.filter(position == chunk_size).withColumns(
        {"chunk": F.col("chunk") + 1, "carried": carry_struct}
    )
    return local_sums.join(
        carries.select("symbol", "chunk", "carried"), ["symbol", "chunk"], "left"
    ).withColumns(
        {
            name: F.col(name)
            + F.coalesce(f"carried.{name}", F.lit(0.0))
            * F.pow(F.lit(1 - alpha), position)
            for name, alpha in alphas.items()
        }
    )
