"""Detect benchmark contamination by matching each item against document windows of the same length.

Texts are compared as shingles of lowercased words with punctuation removed. Shingles are weighted by byte length to
downweight runs of short function words. By default, prefix filtering selects a window's candidates: the items that
contain one of its rarest shingles. This misses no item that meets the similarity threshold. If a radius is set, the
window's SimHash is instead looked up in a multi-index of item fingerprints (Norouzi, Punjani and Fleet, 2012), which
misses no item within the radius. Each candidate is verified using the exact weighted Jaccard similarity of the
shingles. Windows with too little weight in shingles shared with items of their length cannot pass verification, so
they are pruned before the lookup.

The benchmark is broadcast in size-bounded blocks. The corpus is only scanned, never shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.llm.arrays import lengths_to_offsets, ranges
from moodmarket.llm.batches import share, slice_by_size, make_text_udf
from moodmarket.llm.frames import materialize, row_struct
from moodmarket.llm.hamming import unpack_bits, pack_bits
from moodmarket.llm.words import Shingles, normalize_texts, build_shingles

BLOCK_BYTES = 8 << 20

_MATCH_ARROW_TYPE = pa.struct(
    dict(
        item_id=pa.int64(),
        word_start=pa.int32(),
        distance=pa.int32(),
        similarity=pa.float64(),
    )
)
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, word_start: int, distance: int, similarity: double>>"
)
_NUM_BANDS = 4
_BAND_VALUES = 1 << 16
_SHINGLE_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria. A window matches an item if their similarity is at least `threshold`.

    Setting `radius` also limits the Hamming distance between their fingerprints, which misses some edited passages: at
    a similarity of 0.8, fingerprints differ by about 10 bits, and by more than 15 bits in 1 of 40 cases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int | None = None


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the matched `item_ids` and the `matches` for each input row.

    A match describes an item's most similar window (the first on a tie): `item_id`, `word_start`, Hamming `distance`
    and `similarity`. A text shorter than an item is treated as one window. A text or item with fewer words than a
    shingle becomes one shingle, so it only matches exactly. Texts and items that are null or have no words never
    match. Rows are processed independently, so null and duplicate IDs pass through. An empty corpus gives an empty
    result, and an empty benchmark flags no rows.
    """
    results = _with_matches(
        docs.select("doc_id", "text"), benchmark, config, block_bytes
    )
    item_ids = F.array_distinct("matches.item_id").alias("item_ids")
    return results.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), item_ids, "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    return (
        _with_matches(docs, benchmark, config, BLOCK_BYTES)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


class MultiIndex:
    """Index of fingerprints by four 16-bit bands. Any pair within the radius is within radius / 4 on some band."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        self.flips = np.flatnonzero(
            np.bitwise_count(np.arange(_BAND_VALUES)) <= radius // _NUM_BANDS
        )
        buckets = self._slots(fingerprints).ravel()
        self.members = np.argsort(buckets) // _NUM_BANDS
        self.sizes = np.bincount(buckets, minlength=_NUM_BANDS * _BAND_VALUES)
        self.offsets, self.occupied = lengths_to_offsets(self.sizes), self.sizes > 0

    def within_radius(self, query: np.uint64) -> np.ndarray:
        """Return the indices of all fingerprints within the Hamming radius of `query`."""
        probes = self._slots(np.array([query])).T ^ self.flips
        probes = probes[self.occupied[probes]]
        candidates = self.members[ranges(self.offsets[probes], self.sizes[probes])]
        return np.unique(
            candidates[
                np.bitwise_count(self.fingerprints[candidates] ^ query) <= self.radius
            ]
        )

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16).reshape(-1, _NUM_BANDS)
            + np.arange(_NUM_BANDS) * _BAND_VALUES
        )


class BenchmarkBlock:
    """Search index over the shingles and fingerprints of one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self.matching = config
        self.item_ids = items["item_id"].to_pylist()
        self.items = self._shingles(items["text"].combine_chunks())
        self.sizes = np.diff(self.items.offsets)
        self.fingerprints = _compute_simhashes(
            self.items, self.items.offsets[:-1], self.sizes
        )
        self.index = (
            None
            if config.radius is None
            else MultiIndex(self.fingerprints, config.radius)
        )
        # Map each distinct shingle to the sizes of the items that contain it.
        hashes, shingle_ids = np.unique(self.items.hashes, return_inverse=True)
        keys = shingle_ids << 32 | np.repeat(self.sizes, self.sizes)
        unique_keys = np.unique(keys)
        self.known = pd.Index(hashes)
        self.holder_sizes = unique_keys & 0xFFFFFFFF
        self.holder_offsets = lengths_to_offsets(np.bincount(unique_keys >> 32))
        # Build an inverted index from (shingle, item size) to items, sorted by key.
        order = np.argsort(keys)
        self.keys, self.holders = (
            keys[order],
            np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)[order],
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        shingles = self._shingles(texts)
        best_matches = [{} for _ in range(len(texts))]
        text_indices, starts, lengths, sizes = self._promising_windows(shingles)
        fingerprints = _compute_simhashes(shingles, starts, lengths)
        for text_idx, start, length, size, fingerprint in zip(
            text_indices, starts, lengths, sizes, fingerprints, strict=True
        ):
            candidates = (
                self.index.within_radius(fingerprint)
                if self.index
                else self._sharing(shingles, start, length, size)
            )
            for item in candidates[self.sizes[candidates] == size]:
                window_weights = _shingle_weights(shingles, start, length)
                item_weights = _shingle_weights(
                    self.items, self.items.offsets[item], size
                )
                similarity = (window_weights & item_weights).total() / (
                    window_weights | item_weights
                ).total()
                if (
                    similarity >= self.matching.threshold
                    and similarity > best_matches[text_idx].get(item, [0])[-1]
                ):
                    distance = np.bitwise_count(fingerprint ^ self.fingerprints[item])
                    best_matches[text_idx][item] = (
                        self.item_ids[item],
                        start - shingles.offsets[text_idx],
                        distance,
                        similarity,
                    )
        return pa.array(
            [list(matches.values()) for matches in best_matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _shingles(self, texts: pa.Array) -> Shingles:
        return build_shingles(
            normalize_texts(texts, "LMN"), self.matching.shingle_words
        )

    def _sharing(
        self, shingles: Shingles, start: int, length: int, item_size: int
    ) -> np.ndarray:
        """Return items of `item_size` containing any of the window's rarest shingles. Every match must contain one."""
        window = slice(start, start + length)
        keys = self.known.get_indexer(shingles.hashes[window]) << 32 | item_size
        lower, upper = np.searchsorted(self.keys, [keys, keys + 1])
        most_frequent_first = np.argsort(lower - upper)
        cum_weights = shingles.lengths[window][most_frequent_first].cumsum()
        rarest = most_frequent_first[
            cum_weights / cum_weights[-1] >= self.matching.threshold
        ]
        return np.unique(self.holders[ranges(lower[rarest], (upper - lower)[rarest])])

    def _promising_windows(self, shingles: Shingles) -> np.ndarray:
        """Return the text index, start shingle, length and item size of each window that could meet the threshold."""
        shingle_ids = self.known.get_indexer(shingles.hashes)
        positions = np.flatnonzero(shingle_ids >= 0)
        lower = self.holder_offsets[shingle_ids[positions]]
        upper = self.holder_offsets[shingle_ids[positions] + 1]
        positions = np.repeat(positions, upper - lower)
        sizes = self.holder_sizes[ranges(lower, upper - lower)]
        cum_weights = lengths_to_offsets(shingles.lengths)
        windows = [np.empty((4, 0), np.int64)]
        for size in np.unique(sizes):
            hits = positions[sizes == size]
            windows_per_hit = np.minimum(np.diff(hits, prepend=-1), size)
            starts = ranges(hits - windows_per_hit + 1, windows_per_hit)
            text_indices = np.searchsorted(shingles.offsets, starts, "right") - 1
            ends = np.minimum(starts + size, shingles.offsets[text_indices + 1])
            cum_hit_weights = lengths_to_offsets(shingles.lengths[hits])
            hit_weight = np.subtract(
                *cum_hit_weights[np.searchsorted(hits, [ends, starts])]
            )
            is_window = (ends - starts == size) | (
                starts == shingles.offsets[text_indices]
            )
            can_match = (
                hit_weight / (cum_weights[ends] - cum_weights[starts])
                >= self.matching.threshold
            )
            windows.append(
                np.stack(
                    [text_indices, starts, ends - starts, np.full_like(starts, size)]
                )[:, is_window & can_match]
            )
        return np.hstack(windows)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_bytes: int
) -> DataFrame:
    """Return each `row` with its `matches`. Materialize between blocks so a task loads only one block at a time."""
    results = docs.select(
        row_struct(), F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_idx, items in enumerate(_split_benchmark(benchmark, block_bytes)):
        block_matches = _search_block(
            share(docs.sparkSession, BenchmarkBlock(items, config))
        )
        results = (materialize(results) if block_idx else results).withColumn(
            "matches", F.concat("matches", block_matches)
        )
    return results.withColumn("matches", F.sort_array("matches"))


def _search_block(block: Broadcast) -> Column:
    return make_text_udf(lambda texts: block.value.search(texts), _MATCHES_SCHEMA)(
        "row.text"
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition distinct items into blocks, each verified to fit in `block_bytes` excluding its longest item."""
    items = (
        benchmark.select("item_id", F.make_valid_utf8("text").alias("text"))
        .where("text != ''")
        .distinct()
    )
    block_size = (
        F.sum(F.octet_length("text") + 8) - F.max(F.octet_length("text") + 8)
    ).alias("load")
    for hash_bits in count():
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(1 << hash_bits))
        if (
            items.groupBy(block_id)
            .agg(block_size)
            .where(F.col("load") > block_bytes)
            .isEmpty()
        ):
            return filter(
                len,
                (items.where(block_id == i).toArrow() for i in range(1 << hash_bits)),
            )


def _compute_simhashes(
    shingles: Shingles, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash. A bit is set if the shingle hashes with that bit carry over half the weight."""
    fingerprints = np.zeros(len(starts), np.uint64)
    for batch in slice_by_size(lengths, _SHINGLE_BATCH_SIZE):
        # Windows overlap, so compute the bit votes as prefix sums over the union of their shingles.
        positions = np.unique(ranges(starts[batch], lengths[batch]))
        signs = 2 * unpack_bits(shingles.hashes[positions]).astype(np.int8) - 1
        cum_votes = np.pad(
            (signs * shingles.lengths[positions, None]).cumsum(axis=0), ((1, 0), (0, 0))
        )
        local_starts = np.searchsorted(positions, starts[batch])
        fingerprints[batch] = pack_bits(
            cum_votes[local_starts + lengths[batch]] > cum_votes[local_starts]
        )
    return fingerprints


def _shingle_weights(shingles: Shingles, start: int, length: int) -> Counter:
    window = slice(start, start + length)
    weights = Counter()
    for shingle, weight in zip(
        shingles.hashes[window].tolist(), shingles.lengths[window].tolist(), strict=True
    ):
        weights[shingle] += weight
    return weights
