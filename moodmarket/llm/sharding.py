"""Split a corpus into shards of nearly equal byte size by sample-based range partitioning, using only SQL functions.

Records are keyed by text hash, so sorting by key randomizes their order while keeping identical texts together. The
quantiles of a size-weighted key sample become range boundaries, and oversized ranges are resampled and split again.
One task then sorts each range. Shards consist of consecutive ranges, and a range that spans a shard boundary is split
at the exact key where the shard reaches its target size. The result is therefore independent of the sample.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from moodmarket.llm.frames import materialize, uniform, row_struct
from moodmarket.operators.bounded import collect_bounded

MAX_RANGE_BYTES = 4 << 30

_FAN_OUT = 256
_SAMPLES_PER_RANGE = 32
_MIN_RANGES = 64
_MAX_RANGES = 1 << 20


def assign_shards(
    docs: DataFrame,
    n_shards: int = 16,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    max_group_fraction: float = 0.02,
    max_range_bytes: int = MAX_RANGE_BYTES,
) -> DataFrame:
    """Return each row's `passthrough_cols`, `size`, zero-based `shard` and consecutive zero-based `slot` in that shard.

    `size` is the text's UTF-8 byte length plus 1, so a null or empty text has size 1. Identical texts share a shard
    unless their total size exceeds both the largest document and `max_group_fraction` of a shard. Such a group is
    salted across shards, even if its rows are exact duplicates. No shard deviates from its target size by more than
    the larger of these two limits. Slots are ordered by key, then `doc_id` with nulls first. Duplicate rows each get
    their own slot, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    keyed = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        "doc_id",
        size.alias("size"),
        _hash_key("text").alias("key"),
    )
    records = materialize(keyed.withColumn("serial", F.monotonically_increasing_id()))
    total_bytes, max_doc_bytes = (
        value or 1 for value in records.agg(F.sum("size"), F.max("size")).first()
    )
    records = _salt_skewed_keys(
        records,
        max(max_doc_bytes, int(max_group_fraction * total_bytes / n_shards)),
        total_bytes,
    )
    boundaries, range_stats = _find_ranges(
        records, max(max_doc_bytes, min(max_range_bytes, total_bytes // _MIN_RANGES))
    )
    assigned = _place(
        _with_range(records, boundaries),
        range_stats,
        len(boundaries),
        n_shards,
        total_bytes,
    )
    # Small enough to broadcast: one row per shard.
    first_ranks = F.broadcast(
        assigned.groupBy("shard").agg(F.min("rank").alias("first"))
    )
    slot = F.col("rank") - F.col("first")
    return assigned.join(first_ranks, "shard").select(
        "carried.*", "size", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = 16) -> None:
    """Write each document as `row`, with its `size` and `slot`, to a new Parquet path partitioned by `shard`."""
    assigned = assign_shards(docs, n_shards, [row_struct()])
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _hash_key(*columns: str) -> Column:
    """Return a 53-bit hash, which the quantile sketch can store as a double without losing precision."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11)


def _salt_skewed_keys(records: DataFrame, limit: int, total_bytes: int) -> DataFrame:
    """Salt keys whose rows total more than `limit` bytes. There are fewer than `total_bytes / limit` such keys."""
    for salt in ("doc_id", "serial"):
        key_sizes = records.groupBy("key").agg(F.sum("size").alias("weight"))
        skewed_keys = collect_bounded(
            key_sizes.filter(F.col("weight") > limit),
            total_bytes // limit,
            "heavy keys",
        )
        if not skewed_keys:
            break
        is_skewed = F.col("key").isin([row.key for row in skewed_keys])
        records = records.withColumn(
            "key", F.when(is_skewed, _hash_key("key", salt)).otherwise(F.col("key"))
        )
    return records


def _find_ranges(records: DataFrame, limit: int) -> tuple[list[int], list[Row]]:
    """Split ranges until no splittable range exceeds `limit` bytes, then return their lower bounds and statistics."""
    boundaries = [0]
    while True:
        bucketed = _with_range(records, boundaries)
        agg_exprs = (
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.expr("min(key) < max(key) AS divisible"),
        )
        range_stats = collect_bounded(
            bucketed.groupBy("range").agg(*agg_exprs), _MAX_RANGES, "ranges"
        )
        oversized = {
            row.range: row.bytes
            for row in range_stats
            if row.bytes > limit and row.divisible
        }
        new_boundaries = (
            _sample_splitters(bucketed, oversized, len(boundaries), limit)
            - set(boundaries)
            if oversized
            else set()
        )
        if not new_boundaries:
            return boundaries, range_stats
        boundaries = sorted(new_boundaries.union(boundaries))


def _sample_splitters(
    bucketed: DataFrame, oversized: dict[int, int], n_ranges: int, limit: int
) -> set[int]:
    """Return split points from the quantiles of a size-weighted sample of each oversized range's keys."""
    n_splits = min(_FAN_OUT, 2 * max(oversized.values()) // limit + 1)
    range_bytes = _literal_element_at(
        [oversized.get(range_id, 0) for range_id in range(n_ranges)], F.col("range")
    )
    is_sampled = (
        uniform("serial", F.lit(n_ranges)) * range_bytes
        < F.col("size") * n_splits * _SAMPLES_PER_RANGE
    )
    fractions = ", ".join(str(i / n_splits) for i in range(1, n_splits))
    sampled = bucketed.withColumn(
        "drawn", F.when((range_bytes > 0) & is_sampled, F.col("key"))
    )
    quantiles = sampled.groupBy("range").agg(
        F.expr(f"percentile_approx(drawn, array({fractions})) AS keys")
    )
    key_counts = Counter(
        key
        for (key,) in collect_bounded(
            quantiles.select(F.explode("keys")), _MAX_RANGES, "splitters"
        )
    )
    # Isolate any key that spans multiple quantiles in its own range.
    return {*key_counts, *(key + 1 for key, count in key_counts.items() if count > 1)}


def _with_range(records: DataFrame, boundaries: list[int]) -> DataFrame:
    """Add `range`, the index of the last boundary at or below the key, by binary search (one projection per step)."""
    bucketed = records.withColumn("range", F.lit(0))
    for power in reversed(range((len(boundaries) - 1).bit_length())):
        candidate_index = F.col("range") + (1 << power)
        should_advance = _literal_element_at(boundaries, candidate_index) <= F.col(
            "key"
        )
        bucketed = bucketed.withColumn(
            "range", F.when(should_advance, candidate_index).otherwise(F.col("range"))
        )
    return bucketed


def _place(
    bucketed: DataFrame,
    range_stats: list[Row],
    n_ranges: int,
    n_shards: int,
    total_bytes: int,
) -> DataFrame:
    """Add each row's global `rank` and the `shard` that contains the midpoint of its key's byte span."""

    def get_range_offset(metric: str) -> Column:
        range_totals = {row.range: row[metric] for row in range_stats}
        return _literal_element_at(
            list(
                accumulate((range_totals.get(n, 0) for n in range(n_ranges)), initial=0)
            ),
            F.col("range"),
        )

    key_window = Window.partitionBy("range").orderBy("key")
    row_window = Window.partitionBy("range").orderBy("key", "doc_id", "serial")
    ranked = bucketed.withColumns(
        {
            "rank": get_range_offset("rows") + F.row_number().over(row_window),
            "key_end": F.sum("size").over(key_window),
            "row_start": F.sum("size").over(row_window) - F.col("size"),
            "opens_key": ~F.col("key").eqNullSafe(F.lag("key").over(row_window)),
        }
    )
    key_start = F.max(F.when(F.col("opens_key"), F.col("row_start"))).over(key_window)
    midpoint = get_range_offset("bytes") + (key_start + F.col("key_end")) / 2
    return ranked.withColumn(
        "shard",
        F.least(F.floor(midpoint * n_shards / total_bytes), F.lit(n_shards - 1)).cast(
            "int"
        ),
    )


def _literal_element_at(values: list[int], index: Column) -> Column:
    """Return `values[index]`, or null if out of bounds. The list is embedded in the query plan as a single literal."""
    return F.get(
        F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), index
    )
