"""Exact substring deduplication: remove every repeated passage from a corpus using sharded suffix arrays.

A window is a substring of `length` bytes starting at any byte offset of a text. A suffix array only finds duplicate
windows within one shard, so windows are partitioned by content:

1. A window's anchor is its minimizer, the minimum hash over its shorter substrings. Identical windows share an anchor,
   as do most adjacent windows. A window whose anchor occurs only once in the corpus is unique and is filtered out.
2. All remaining windows with the same anchor go to one anchor partition (the `home` column), keyed by a block of text
   containing the anchor. Adjacent anchors usually share a partition, so windows are shuffled as long pieces of text.
3. Anchor partitions are packed into shards. In a shard's suffix array, identical windows are adjacent and have a long
   common prefix.
4. A partition too large for one shard is split. Each part carries one copy of each of its windows over to another
   round of the same steps, now with the whole window as the anchor, until no partition is too large.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.llm.arrays import (
    lengths_to_offsets,
    ranges,
    run_offsets,
    sliding_reduce,
    sums,
    find_true_runs,
)
from moodmarket.llm.batches import (
    byte_lengths,
    slice_by_size,
    make_text_udf,
    rebatch_by_key,
)
from moodmarket.llm.frames import (
    delete_materialized,
    skew_join_groups,
    materialize,
    row_struct,
)
from moodmarket.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from moodmarket.llm.words import factorize

SHARD_BYTES = 1 << 20

# Long enough for chance repeats to be rare, short enough for many windows to share an anchor.
_ANCHOR_BYTES = 32
# Small anchor partitions share a suffix array up to this size. Larger arrays only hurt CPU cache locality.
_WORKING_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The low bits of each hash are replaced with its position, which breaks ties.
_POSITION_MASK = np.uint64(2**20 - 1)

# Rows are keyed by id and text, since ids may be null or duplicated. Rows with the same key have the same bytes removed.
_TEXT_KEY_COLUMNS = ["id_key", "text_key"]
# A run of windows in one text, from `start` to `end` (exclusive). A piece also includes their `bytes`.
_WINDOWS_SCHEMA = "id_key bigint, text_key bigint, start int, end int"


def remove_repeats(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal removed `spans` (`start`, `end`), `kept` bytes and their `text`.

    A byte is removed if it lies in a substring of `length` bytes that also occurs at another position, in the same
    text or a different one. All occurrences are removed, so duplicate rows end up empty unless they are shorter than
    `length`. `text` also omits partial characters left at span boundaries. Null texts are treated as empty, and invalid
    UTF-8 is read as U+FFFD. Ids may be null or duplicated, texts are not truncated, and empty input gives an empty
    result. `shard_bytes` limits task memory to roughly 150 times its value and does not affect the result.
    """
    deduplicated = _deduplicate_substrings(
        docs.select("doc_id", "text"), length, shard_bytes
    )
    return deduplicated.select(
        "row.doc_id", "cut.n_bytes", "cut.spans", "cut.kept", _kept_text().alias("text")
    )


def strip_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated passages from `text` as in `remove_repeats`, preserving all other columns.

    Rows whose entire text is removed are dropped. Null and empty texts are left unchanged.
    """
    deduplicated = _deduplicate_substrings(docs, length, SHARD_BYTES)
    is_unchanged = F.size("cut.spans") == 0
    row = F.when(is_unchanged, F.col("row")).otherwise(
        F.col("row").withField("text", _kept_text())
    )
    return (
        deduplicated.filter(is_unchanged | (_kept_text() != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def _deduplicate_substrings(
    docs: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return each input `row` with a `cut` struct holding the result of `_remove_spans` for its text."""
    if not 1 <= length <= min(shard_bytes // 4, _WORKING_BYTES):
        raise ValueError(
            f"the length must be from 1 to {min(shard_bytes // 4, _WORKING_BYTES)}, not {length}"
        )
    keys = F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("id_key"), F.xxhash64(
        "text"
    ).alias("text_key")
    repeated_runs = _find_repeated_windows(
        _split_into_pieces(docs.select(*keys, "text"), length, shard_bytes),
        length,
        shard_bytes,
    )
    runs_by_text = repeated_runs.groupBy(_TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("windows")
    )
    joined = docs.select(row_struct(), *keys).join(
        _hint_shuffle_hash(runs_by_text), _TEXT_KEY_COLUMNS, "left"
    )
    return_type = "n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary, mended string"
    removal_result = make_text_udf(
        partial(_remove_spans_batch, length=length), return_type
    )("row.text", "windows")
    return joined.select("row", removal_result.alias("cut"))


def _hint_shuffle_hash(runs: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts. Runs grow with the corpus, so they must not be broadcast."""
    return runs.hint("shuffle_hash")


def _kept_text() -> Column:
    return F.coalesce("cut.mended", F.col("cut.kept").cast("string"))


def _split_into_pieces(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Split texts into pieces of bounded size, overlapping so that each window is in exactly one piece."""
    step = min(_WORKING_BYTES, shard_bytes // 4)
    encoded = texts.select(
        *_TEXT_KEY_COLUMNS, F.make_valid_utf8("text").cast("binary").alias("bytes")
    )
    starts = F.when(
        F.length("bytes") >= length,
        F.sequence(F.lit(0), F.length("bytes") - length, F.lit(step)),
    )
    pieces = encoded.withColumn("start", F.explode(starts))
    return pieces.withColumn(
        "bytes", F.substring("bytes", F.col("start") + 1, step + length - 1)
    )


def _find_repeated_windows(
    pieces: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return runs covering exactly the windows that occur more than once across the pieces."""
    results = []
    anchor_bytes = min(_ANCHOR_BYTES, length)
    while True:
        # The text block that keys a partition has so few windows that a full shard of them must contain duplicates.
        partitioned = _partition_by_anchor(
            pieces, length, anchor_bytes, stretch=shard_bytes // (2 * length)
        )
        runs = materialize(_search_anchor_partitions(partitioned, length, shard_bytes))
        delete_materialized(partitioned)
        results.append(runs.filter(F.isnull("bytes")))
        pieces = runs.filter(F.isnotnull("bytes")).drop("end")
        anchor_bytes = length
        if pieces.isEmpty():
            return reduce(DataFrame.unionByName, results)


def _partition_by_anchor(
    pieces: DataFrame, length: int, anchor_bytes: int, stretch: int
) -> DataFrame:
    """Materialize the windows whose anchor occurs more than once, as pieces with a `home` partition key."""
    compute_anchors = partial(_anchor_windows, length=length, anchor_bytes=anchor_bytes)
    anchored = materialize(
        pieces.mapInArrow(
            compute_anchors, f"{_WINDOWS_SCHEMA}, piece int, anchor bigint"
        )
    )
    partition_key = F.min(
        F.xxhash64("text_key", F.floor(F.col("start") / stretch))
    ).alias("home")
    shared_anchors = materialize(
        anchored.groupBy("anchor")
        .agg(F.count("*").alias("uses"), partition_key)
        .filter("uses > 1")
    )

    # Duplicate rows produce the same runs. Deduplicate the runs here; the join below applies them to every copy.
    keyed_runs = (
        skew_join_groups(anchored, shared_anchors, "anchor", "uses")
        .select(*_TEXT_KEY_COLUMNS, "piece", "start", "end", "home")
        .distinct()
    )
    window_spec = Window.partitionBy(*_TEXT_KEY_COLUMNS, "piece").orderBy("start")
    continues_run = (F.lag("end").over(window_spec) == F.col("start")) & (
        F.lag("home").over(window_spec) == F.col("home")
    )
    merged_runs = (
        keyed_runs.withColumn("opens_run", ~F.coalesce(continues_run, F.lit(False)))
        .withColumn("run", F.count_if("opens_run").over(window_spec))
        .groupBy(*_TEXT_KEY_COLUMNS, "piece", "run", "home")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    run_bytes = F.substring(
        "bytes",
        F.col("start") - F.col("piece") + 1,
        F.col("end") - F.col("start") + length - 1,
    )
    candidates = pieces.withColumnRenamed("start", "piece").join(
        _hint_shuffle_hash(merged_runs), [*_TEXT_KEY_COLUMNS, "piece"]
    )
    # Duplicate rows may have carried over pieces of different lengths, so a run can lie past the end of a piece.
    candidates = candidates.select(
        *_TEXT_KEY_COLUMNS, "start", "end", "home", run_bytes.alias("bytes")
    ).filter(F.length("bytes") >= length)
    partitioned = materialize(
        candidates.withColumn("serial", F.monotonically_increasing_id())
    )
    delete_materialized(anchored)
    return partitioned


def _search_anchor_partitions(
    pieces: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return runs of repeated windows (with null `bytes`) and the pieces carried over from split partitions."""
    partition_sizes = pieces.groupBy("home").agg(
        F.sum(F.col("end") - F.col("start") + length - 1).alias("weight")
    )
    n_parts = F.ceil(F.col("weight") / shard_bytes)
    salted_key = F.xxhash64("home", F.pmod(F.xxhash64("serial"), n_parts))
    salted = skew_join_groups(
        pieces, materialize(partition_sizes), "home", "weight"
    ).select(
        *_TEXT_KEY_COLUMNS,
        "start",
        "bytes",
        salted_key.alias("part"),
        (n_parts > 1).alias("divided"),
    )
    repartitioned = salted.repartition("part").sortWithinPartitions("part")
    return repartitioned.mapInArrow(
        partial(_search_parts, length=length), f"{_WINDOWS_SCHEMA}, bytes binary"
    )


def _anchor_windows(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same minimizer position, breaking ties by the leftmost position."""
    for batch in batches:
        data = batch["bytes"]
        sizes = byte_lengths(batch["bytes"])
        results = []
        for rows in slice_by_size(sizes, _WORKING_BYTES):
            text = np.frombuffer(b"".join(data[rows].to_pylist()), np.uint8).astype(
                np.uint64
            )
            hashes = (
                sliding_reduce(text, anchor_bytes, _combine_hashes) * _HASH_MULTIPLIER
            )
            packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
            minimizers = sliding_reduce(packed, length - anchor_bytes + 1, np.minimum)
            offsets = lengths_to_offsets(sizes[rows])
            bounds = np.union1d(run_offsets(minimizers), offsets[:-1])
            piece_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
            starts = bounds[:-1] - offsets[piece_indices]
            ends = bounds[1:] - offsets[piece_indices]
            results.append(
                [
                    piece_indices + rows.start,
                    starts,
                    ends,
                    hashes[minimizers[bounds[:-1]] & _POSITION_MASK].view(np.int64),
                ]
            )
        piece_indices, starts, ends, anchors = np.hstack(results)
        ends = np.minimum(ends, sizes[piece_indices] - length + 1)
        runs = _to_text_offsets(batch, piece_indices, starts, ends)
        yield pa.record_batch(
            {**runs, "piece": batch["start"].take(piece_indices), "anchor": anchors}
        ).filter(starts < ends)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint64(29)) + right


def _search_parts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "part"):
        part_offsets = run_offsets(batch["part"].to_numpy())
        for shard in slice_by_size(
            sums(byte_lengths(batch["bytes"]), part_offsets), _WORKING_BYTES
        ):
            yield _search_shard(
                batch[part_offsets[shard.start] : part_offsets[shard.stop]], length
            )


def _search_shard(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Build a suffix array over the distinct pieces and find repeated windows by comparing adjacent suffixes."""
    distinct, codes = factorize(pieces["bytes"])
    data = b"".join(piece + b"\0" for piece in distinct.to_pylist())
    sizes = byte_lengths(distinct)
    offsets = lengths_to_offsets(sizes + 1)
    # Shift byte values by 2 to reserve 1 for the piece separator and 0 for the end sentinel.
    text = np.frombuffer(data, np.uint8) + np.int16(2)
    text[offsets[1:] - 1], text[-1] = 1, 0
    suffix_array = build_suffix_array(text)
    is_window_start = np.zeros(len(text), bool)
    is_window_start[ranges(offsets[:-1], sizes - length + 1)] = True
    matches_previous = compute_permuted_lcp(text, suffix_array) >= length
    is_repeated = matches_previous | np.repeat(np.bincount(codes) > 1, sizes + 1)
    is_repeated[suffix_array[:-1][matches_previous[suffix_array[1:]]]] = True

    # Emit the runs of repeated windows for every copy of each distinct piece.
    starts, ends = find_true_runs(is_repeated & is_window_start)
    first_run = np.searchsorted(starts, offsets)
    n_runs = np.diff(first_run)[codes]
    rows = np.repeat(np.arange(len(pieces)), n_runs)
    runs = ranges(first_run[codes], n_runs)
    repeated_runs = _to_text_offsets(
        pieces,
        rows,
        starts[runs] - offsets[codes[rows]],
        ends[runs] - offsets[codes[rows]],
    )
    repeated_runs["bytes"] = pa.nulls(len(rows), pa.binary())

    # Other parts of a split partition may contain the same windows, so carry one copy of each into the next round.
    first_rows = np.unique(codes, return_index=True)[1]
    is_split = pieces["divided"].to_numpy(zero_copy_only=False)[first_rows]
    starts, ends = find_true_runs(
        is_window_start & ~matches_previous & np.repeat(is_split, sizes + 1)
    )
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    carryover = _to_text_offsets(
        pieces,
        first_rows[piece_indices],
        starts - offsets[piece_indices],
        ends - offsets[piece_indices],
    )
    carryover["bytes"] = pa.array(
        [data[a : b + length - 1] for a, b in zip(starts, ends, strict=True)],
        pa.binary(),
    )
    return pa.concat_batches(
        [pa.record_batch(repeated_runs), pa.record_batch(carryover)]
    )


def _to_text_offsets(
    pieces: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert runs of windows from piece-relative to text-relative offsets and attach their text keys."""
    base = pieces["start"].to_numpy()[rows]
    offsets = {
        "start": (base + starts).astype(np.int32),
        "end": (base + ends).astype(np.int32),
    }
    return {name: pieces[name].to_numpy()[rows] for name in _TEXT_KEY_COLUMNS} | offsets


def _remove_spans_batch(
    texts: pa.Array, windows: pa.Array, length: int
) -> pa.StructArray:
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct(
        {
            "n_bytes": pa.int64(),
            "spans": pa.list_(span_type),
            "kept": pa.binary(),
            "mended": pa.string(),
        }
    )
    rows = zip(texts.cast(pa.binary()).to_pylist(), windows.to_pylist(), strict=True)
    return pa.array(
        [_remove_spans(data, runs or [], length) for data, runs in rows], result_type
    )


def _remove_spans(data: bytes, windows: list[list[int]], length: int) -> tuple:
    """Remove sorted runs of windows. The last field is the repaired text if a character was split, otherwise None."""
    spans = []
    for start, end in windows:
        end += length - 1
        if spans and start <= spans[-1][1]:
            start, end = spans[-1][0], max(end, spans.pop()[1])
        spans.append((start, end))
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    parts = [
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    splits_character = any(
        bound < len(data) and data[bound] & 0xC0 == 0x80 for bound in bounds
    )
    repaired_text = (
        "".join(part.decode(errors="ignore") for part in parts)
        if splits_character
        else None
    )
    return len(data), spans, b"".join(parts), repaired_text
