"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) array construction for a single shard."""

from itertools import chain

import numpy as np

from moodmarket.llm.arrays import lengths_to_offsets, ranges, sums


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in sorted order. The text must end with a unique 0 sentinel.

    Uses the linear-time SA-IS algorithm (Nong, Zhang and Chan, 2009). A suffix is S-type if it sorts before the next
    suffix and L-type otherwise. An S-type suffix preceded by an L-type suffix is leftmost S-type (LMS). The order of
    the LMS suffixes induces the order of all others. To find it, the LMS substrings are induced-sorted and replaced
    by their ranks, and the reduced text, at most half as long, is sorted recursively.
    """
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    if not len(lms_positions):
        return np.arange(len(text))
    lms_index = np.full(len(text), -1)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    order = lms_index[_induced_sort(text, is_s_type, lms_positions)]
    order = order[order >= 0]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = build_suffix_array(ranks)
    return _induced_sort(text, is_s_type, lms_positions[order])


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length with its predecessor in the suffix array.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous text position. Only
    the remaining, irreducible values need direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    match_end = np.arange(len(text))
    active = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    n_compared = 0
    while len(active):
        offsets = np.arange(n_compared, n_compared + 1 + n_compared // 8)[:, None]
        matches = text.take(active + offsets, mode="clip") == text.take(
            predecessors[active] + offsets, mode="clip"
        )
        matches = np.logical_and.accumulate(matches)
        match_end[active] += matches.sum(axis=0)
        active = active[matches[-1]]
        n_compared = n_compared + len(offsets)
    return np.maximum.accumulate(match_end) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. All positions in a run of equal symbols take the type of the last one."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS suffixes in a forward pass, then S-type suffixes in a backward pass.

    Each symbol has one bucket for its L-type suffixes and one for its S-type suffixes. A pass appends to the buckets
    while iterating over them: for each suffix i, suffix i - 1 is added to its bucket if it has the type being induced.
    """
    bucket_ids = 2 * text.astype(np.int64) + is_s_type
    buckets = [[] for _ in range(2 * int(text.max()) + 2)]
    prev_bucket_ids = np.roll(bucket_ids, 1)
    prev_is_s_type = np.roll(is_s_type, 1)

    def get_target_buckets(should_induce: np.ndarray) -> list[list[int]]:
        buckets_with_discard = np.fromiter([*buckets, []], object)
        return buckets_with_discard[
            np.where(should_induce, prev_bucket_ids, len(buckets))
        ].tolist()

    for position, bucket_id in zip(
        lms_positions.tolist(), bucket_ids[lms_positions].tolist(), strict=True
    ):
        buckets[bucket_id].append(position)
    target_buckets = get_target_buckets(~prev_is_s_type)
    for suffix in chain.from_iterable(buckets):
        target_buckets[suffix].append(suffix - 1)

    for l_bucket, s_bucket in zip(buckets[::2], buckets[1::2], strict=True):
        l_bucket.reverse()
        s_bucket.clear()
    target_buckets = get_target_buckets(prev_is_s_type)
    for suffix in chain.from_iterable(reversed(buckets)):
        target_buckets[suffix].append(suffix - 1)
    # The position before suffix 0 is recorded as -1, which wraps around to the last suffix.
    descending = np.fromiter(
        chain.from_iterable(reversed(buckets)), np.int64, len(text)
    )
    descending[-1] = len(text) - 1
    return descending[::-1]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted order. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    lengths = lengths[same_length]
    positions = ranges(starts[same_length], lengths)
    mismatches = (
        text[positions]
        != text[
            positions
            + np.repeat(starts[same_length + 1] - starts[same_length], lengths)
        ]
    )
    is_new_rank = np.ones(len(order), bool)
    is_new_rank[same_length + 1] = sums(mismatches, lengths_to_offsets(lengths), bool)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = is_new_rank.cumsum() - 1
    return ranks
