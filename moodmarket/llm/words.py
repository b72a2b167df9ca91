"""Word splitting and shingling for batches of texts. Words are delimited by ASCII whitespace."""

import unicodedata
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from moodmarket.llm.arrays import lengths_to_offsets, ranges, sums, find_true_runs
from moodmarket.llm.batches import byte_lengths, make_list_array

# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
SHINGLE_SEED = 42

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """The XXH64 hash and byte length of each shingle. The shingles of text i are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with the offsets of each text's words."""
    parts = pc.ascii_split_whitespace(texts)
    is_non_empty = byte_lengths(parts.values) > 0
    return parts.values.filter(is_non_empty), lengths_to_offsets(
        sums(is_non_empty, parts.offsets.to_numpy())
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes and per-text offsets for the words that `split_words` would produce.

    Most words are hashed directly from the text buffer, without being extracted.
    """
    joined = b" ".join(
        [*texts.cast(pa.binary()).to_numpy(zero_copy_only=False), b" " * 8]
    )
    data = np.frombuffer(joined, np.uint8)
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    starts, ends = find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    lengths = ends - starts
    hashes = _mix_bits(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    # A word of up to 16 bytes is fully determined by its length and its first and last 8 bytes.
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = (
        _mix_bits(hashes[over_8_bytes]) ^ uint64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    bounds = zip(
        starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist(), strict=True
    )
    hashes[over_16_bytes] = np.fromiter(
        (xxh64_intdigest(joined[start:end]) for start, end in bounds), np.uint64
    )
    return _mix_bits(hashes).view(np.int64), np.searchsorted(
        starts, lengths_to_offsets(byte_lengths(texts) + 1)
    )


def factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def build_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash each run of `width` words, joined by single spaces. A shorter text gives one shingle if it has any words."""
    words, offsets = split_words(texts)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    first_word = ranges(offsets[:-1], n_shingles)
    joined = (
        pc.binary_join(make_list_array(words, np.array([0, len(words)])), " ")
        .cast(pa.binary())[0]
        .as_py()
    )
    word_starts = lengths_to_offsets(byte_lengths(words) + 1)
    starts = word_starts[first_word]
    ends = (
        word_starts[first_word + np.repeat(np.minimum(n_words, width), n_shingles)] - 1
    )
    hashes = [
        xxh64_intdigest(joined[a:b], SHINGLE_SEED)
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return Shingles(
        np.array(hashes, np.uint64), ends - starts, lengths_to_offsets(n_shingles)
    )


def normalize_texts(texts: pa.Array, categories: str) -> pa.Array:
    """Lowercase characters in the given major Unicode categories, such as "LN", and replace all others with spaces."""

    def normalize_character(character: str) -> int:
        return ord(
            character.lower()[0]
            if unicodedata.category(character)[0] in categories
            else " "
        )

    code_points, offsets = _code_points(texts)
    joined = (
        _map_characters(code_points, normalize_character, "<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    return pa.array(
        [joined[start:end] for start, end in pairwise(offsets.tolist())], pa.string()
    )


def count_characters(
    texts: pa.Array, *predicates: Callable[[str], bool]
) -> list[np.ndarray]:
    """For each predicate, count the matching characters in each text."""
    code_points, offsets = _code_points(texts)
    return [
        sums(_map_characters(code_points, predicate, "?"), offsets)
        for predicate in predicates
    ]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    return code_points, lengths_to_offsets(
        np.array([len(string) for string in strings], np.int64)
    )


def _map_characters(
    code_points: np.ndarray, function: Callable[[str], int], dtype: str
) -> np.ndarray:
    """Map a function over the characters, evaluating it only once per distinct character."""
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct] = [
        function(chr(code_point)) for code_point in distinct.tolist()
    ]
    return lookup_table[code_points]
