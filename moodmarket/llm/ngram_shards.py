"""N-gram sharding that co-locates each n-gram with the counts needed to compute its probability.

The shard key is an n-gram's second-to-last word, which it shares with its context and its suffixes of two or more
words. To handle skew, a hot key (a word too frequent for one shard) is split across a square grid of shards, called
tiles: the preceding word determines the row, and the following word determines the column.

Input rows contain `language`, `text_key` and the `text` bytes. An n-gram is a row of 64-bit word hashes, and a record
is an n-gram plus one integer value. Records from the same text block bound for the same shard are packed into one
Spark row, where their many repeated words compress well.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.llm.arrays import lengths_to_offsets, run_offsets
from moodmarket.llm.batches import SLICE_BYTES, byte_lengths, share, slice_by_size
from moodmarket.llm.frames import materialize
from moodmarket.llm.words import hash_words
from moodmarket.operators.bounded import collect_bounded

SHARD_NGRAMS = 1 << 19
MAX_LANGUAGES = 10_000
# If the number of hot keys would exceed this limit, the shard size is increased instead.
MAX_COMMON_WORDS = 1 << 20

_RECORDS_SCHEMA = (
    "language bigint, shard bigint, copy bigint, n_records bigint, records binary"
)
_BLOCK_BYTES = 1 << 24
# Small inputs use smaller shards than requested to keep all cores busy, but shards below the minimum do not pay off.
_SHARDS_PER_CORE = 8
_MIN_SHARD_NGRAMS = 1 << 14
# Sentinel hash marking the start and end of a text.
_BOUNDARY_TOKEN_HASH = 0x2545F4914F6CDD1D
_HASH_MULTIPLIER = 0x5851F42D4C957F2D


class ShardPass(NamedTuple):
    """One of `of` equal subsets of the shards. Processing them sequentially reduces shuffle space by that factor."""

    number: int
    of: int


class Tile(NamedTuple):
    """The shard IDs in a tile's `row`, `column` and full `grid`."""

    row: range
    column: range
    grid: range


class ShardLayout:
    """One language's shards, numbered from `first`: `n_plain` regular shards, followed by a grid per hot key."""

    def __init__(
        self, first: int, n_regular_shards: int, grid_widths: dict[int, int]
    ) -> None:
        self.first, self.n_plain = first, n_regular_shards
        self.common = pd.Index(list(grid_widths), np.int64)
        self.sides = np.array(list(grid_widths.values()), np.int64)
        self.grids = first + n_regular_shards + lengths_to_offsets(self.sides**2)

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard ID of each n-gram."""
        shards = self.first + _hash_to_bucket(ngrams[:, -2], self.n_plain)
        grid_indices = self.common.get_indexer(ngrams[:, -2])
        hot_rows = np.flatnonzero(grid_indices >= 0)
        widths = self.sides[grid_indices[hot_rows]]
        suffixes = ngrams[hot_rows, -3:]
        shards[hot_rows] = (
            self.grids[grid_indices[hot_rows]]
            + _hash_to_bucket(suffixes[:, 0], widths) * widths
            + _hash_to_bucket(suffixes[:, -1], widths)
        )
        return shards

    def tile(self, shard: int) -> Tile | None:
        """Return the shard's location in its grid, or None for a regular shard."""
        grid_index = np.searchsorted(self.grids, shard, "right") - 1
        if grid_index < 0:
            return None
        width = self.sides[grid_index]
        grid = range(self.grids[grid_index], self.grids[grid_index + 1])
        row, column = divmod(shard - grid.start, width)
        return Tile(grid[row * width :][:width], grid[column::width], grid)


@dataclass(frozen=True)
class ShardPlan:
    """Per-language `layouts` for shards of about `size` n-grams. Texts in languages without a layout are skipped."""

    order: int
    size: int
    layouts: Broadcast

    def counts(self, texts: DataFrame, shard_pass: ShardPass) -> DataFrame:
        """Return this pass's n-gram counts per text block, packed into `records` by `language` and `shard`."""

        def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for language, ngrams, _, _ in self._ngrams(batches, shard_pass):
                records = sum_by_ngram(
                    np.column_stack([ngrams, np.ones(len(ngrams), np.int64)])
                )
                yield _pack_records(
                    language,
                    self.layouts.value[language].shards_of(records[:, :-1]),
                    0,
                    records,
                )

        return texts.mapInArrow(pack_counts, _RECORDS_SCHEMA).drop("copy")

    def occurrences(
        self, texts: DataFrame, shard_pass: ShardPass, replica_counts: Broadcast
    ) -> DataFrame:
        """Like `counts`, but pair each n-gram with its `text_key`, which also selects the shard replica (`copy`)."""

        def pack_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for language, ngrams, shards, text_keys in self._ngrams(
                batches, shard_pass
            ):
                replica_ids = _hash_to_bucket(text_keys, replica_counts.value[shards])
                yield _pack_records(
                    language, shards, replica_ids, np.column_stack([ngrams, text_keys])
                )

        return texts.mapInArrow(pack_occurrences, _RECORDS_SCHEMA)

    def loads(self, texts: DataFrame) -> DataFrame:
        """Return the number of n-grams (`load`) routed to each `shard`."""

        def count_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, _, shards, _ in self._ngrams(batches, ShardPass(0, 1)):
                yield pa.record_batch(
                    pc.value_counts(shards).flatten(), ["shard", "load"]
                )

        return (
            texts.mapInArrow(count_by_shard, "shard bigint, load bigint")
            .groupBy("shard")
            .agg(F.sum("load").alias("load"))
        )

    @property
    def n_shards(self) -> int:
        """Total number of shards across all languages, bounded by a small multiple of `MAX_COMMON_WORDS`."""
        return max(
            (int(layout.grids[-1]) for layout in self.layouts.value.values()), default=0
        )

    def records(
        self, batches: Iterable[pa.RecordBatch], chunk_size: int
    ) -> Iterator[np.ndarray]:
        """Unpack rows from `counts` or `occurrences` into chunks of about `chunk_size` records."""
        codec, width = pa.Codec("zstd"), self.order + 1
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(batch["n_records"].to_numpy(), chunk_size)
        ):
            packed = zip(
                chunk["records"].to_pylist(),
                chunk["n_records"].to_pylist(),
                strict=True,
            )
            columns = (
                np.frombuffer(codec.decompress(data, 8 * width * n), np.int64)
                for data, n in packed
            )
            yield np.hstack([values.reshape(width, -1) for values in columns]).T

    def _ngrams(
        self, batches: Iterator[pa.RecordBatch], shard_pass: ShardPass
    ) -> Iterator[tuple]:
        """Yield (language, n-grams, shard IDs, text keys) per text block for this pass, preserving text order."""
        for language, batch in _batch_by_language(batches, _BLOCK_BYTES):
            if layout := self.layouts.value.get(language):
                slices = slice_by_size(byte_lengths(batch["text"]), SLICE_BYTES)
                results = [
                    self._in_wave(batch[row_slice], layout, shard_pass)
                    for row_slice in slices
                ]
                yield language, *map(np.concatenate, zip(*results, strict=True))

    def _in_wave(
        self, batch: pa.RecordBatch, layout: ShardLayout, shard_pass: ShardPass
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pad_width, (words, offsets) = self.order - 1, hash_words(batch["text"])
        windows = sliding_window_view(
            np.insert(words, np.repeat(offsets, pad_width), _BOUNDARY_TOKEN_HASH),
            self.order,
        )
        offsets = offsets + pad_width * np.arange(len(offsets))
        shards = layout.shards_of(windows)
        mask = shards % shard_pass.of == shard_pass.number
        # A text ends at its first trailing boundary token. Windows extending past it are not valid n-grams.
        mask[offsets[1:, None] - np.arange(1, pad_width)] = False
        indices = np.flatnonzero(mask)
        text_keys = np.repeat(
            batch["text_key"].to_numpy(), np.diff(np.searchsorted(indices, offsets))
        )
        return windows[indices], shards[indices], text_keys


def plan_shards(texts: DataFrame, order: int, shard_ngrams: int) -> ShardPlan:
    """Build a shard plan from sampled word frequencies. Estimates suffice because results do not depend on them."""
    stride = max(shard_ngrams >> 11, 1)
    spark = texts.sparkSession
    sampled_df = texts.mapInArrow(
        partial(_sample_words, stride=stride), "language bigint, word bigint"
    )
    word_counts_df = materialize(
        sampled_df.groupBy("language", "word").agg(
            (F.count("*") * stride).alias("uses")
        )
    )
    remaining_counts = dict(
        collect_bounded(
            word_counts_df.groupBy("language").sum("uses"), MAX_LANGUAGES, "languages"
        )
    )
    total = sum(remaining_counts.values())
    size_for_parallelism = max(
        total // (_SHARDS_PER_CORE * spark.sparkContext.defaultParallelism),
        _MIN_SHARD_NGRAMS,
    )
    shard_size = max(
        min(shard_ngrams, size_for_parallelism), total // MAX_COMMON_WORDS + 1
    )
    grid_widths = {language: {} for language in remaining_counts}
    layouts = {}
    first_shard = 0
    for language, word, count in sorted(
        collect_bounded(
            word_counts_df.where(F.col("uses") > shard_size), MAX_COMMON_WORDS, "words"
        )
    ):
        grid_widths[language][word] = math.ceil(math.sqrt(count / shard_size))
        remaining_counts[language] -= count
    for language in sorted(remaining_counts):
        layouts[language] = ShardLayout(
            first_shard,
            remaining_counts[language] // shard_size + 1,
            grid_widths[language],
        )
        first_shard = layouts[language].grids[-1]
    return ShardPlan(order, shard_size, share(spark, layouts))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (key, rows) groups from batches sorted by `key_columns`, holding at most one batch in memory."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = run_offsets(*(batch[name].to_numpy() for name in key_columns))
        return (batch[start:end] for start, end in pairwise(offsets.tolist()))

    return groupby(
        (run for batch in batches for run in split_by_key(batch)),
        lambda run: tuple(run[name][0].as_py() for name in key_columns),
    )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram. A unigram's hash equals its word hash."""
    return reduce(
        lambda acc, word_hashes: acc * _HASH_MULTIPLIER + word_hashes, ngrams.T
    )


def sum_by_ngram(records: np.ndarray) -> np.ndarray:
    """Group records by n-gram and sum their values, preserving first-occurrence order."""
    group_ids, keys = pd.factorize(hash_ngrams(records[:, :-1]))
    representative_indices = np.empty(len(keys), np.intp)
    representative_indices[group_ids] = np.arange(len(records))
    aggregated = records.take(representative_indices, axis=0)
    aggregated[:, -1] = np.bincount(group_ids, records[:, -1])
    return aggregated


def _hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    return (hashes & 0xFFFFFFFF) * n_buckets >> 32


def _batch_by_language(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for (language,), runs in iter_sorted_groups(
        (batch.sort_by("language") for batch in batches), "language"
    ):
        for run in runs:
            yield from (
                (language, run[row_slice])
                for row_slice in slice_by_size(byte_lengths(run["text"]), max_bytes)
            )


def _sample_words(
    batches: Iterator[pa.RecordBatch], stride: int
) -> Iterator[pa.RecordBatch]:
    for language, batch in _batch_by_language(batches, SLICE_BYTES):
        words, offsets = hash_words(batch["text"])
        sample = np.insert(words, offsets[:-1], _BOUNDARY_TOKEN_HASH)[::stride]
        yield pa.record_batch(
            {"language": np.full(len(sample), language), "word": sample}
        )


def _pack_records(
    language: int,
    shards: np.ndarray,
    replica_ids: np.ndarray | int,
    records: np.ndarray,
) -> pa.RecordBatch:
    """Compress records into one row per shard and replica, preserving input order within each row."""
    group_ids, group_keys = pd.factorize(shards << 32 | replica_ids)
    # Downcast the group IDs to a narrow integer type so they sort in linear time.
    sort_indices = np.argsort(
        group_ids.astype(np.min_scalar_type(len(group_keys))), kind="stable"
    )
    offsets, records, codec = (
        lengths_to_offsets(np.bincount(group_ids)),
        records.take(sort_indices, axis=0),
        pa.Codec("zstd", 2),
    )
    payloads = [
        codec.compress(records[start:end].T.tobytes(), asbytes=True)
        for start, end in pairwise(offsets.tolist())
    ]
    columns = {
        "language": np.full(len(group_keys), language),
        "shard": group_keys >> 32,
        "copy": group_keys & 0xFFFFFFFF,
    }
    return pa.record_batch(
        columns
        | {"n_records": np.diff(offsets), "records": pa.array(payloads, pa.binary())}
    )
