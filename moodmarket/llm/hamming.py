"""Bit-sliced search for 64-bit fingerprints within a Hamming radius.

Fingerprints are transposed into bit planes in blocks of 64: word b of plane p holds bit p of each fingerprint in block
b. One XOR then compares a query bit against a whole block, and the 64 distances accumulate in bit-sliced counters.
"""

from collections.abc import Iterator

import numpy as np

from moodmarket.llm.arrays import ranges
from moodmarket.llm.batches import slice_by_size

FINGERPRINT_BITS = 64

_ALL_BITS_MASK = np.uint64(2**FINGERPRINT_BITS - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCK_BATCH_SIZE = 1 << 14


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all index pairs (i, j) within the Hamming radius where `starts[i] <= j < ends[i]`."""
    planes = _to_bit_planes(fingerprints)
    n_blocks = np.where(
        ends > starts,
        (ends - 1) // FINGERPRINT_BITS - starts // FINGERPRINT_BITS + 1,
        0,
    )
    for batch in slice_by_size(n_blocks, _BLOCK_BATCH_SIZE):
        queries = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        blocks = ranges(starts[batch] // FINGERPRINT_BITS, n_blocks[batch])
        lanes = _lane_mask_from(
            starts[queries] - blocks * FINGERPRINT_BITS
        ) & ~_lane_mask_from(ends[queries] - blocks * FINGERPRINT_BITS)
        match_indices, lanes = _match_within_radius(
            planes, fingerprints[queries], blocks, lanes, radius
        )
        hit, lane = np.nonzero(unpack_bits(lanes))
        yield queries[match_indices][hit], blocks[match_indices][
            hit
        ] * FINGERPRINT_BITS + lane


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit values. This is the inverse of `unpack_bits`."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    return pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))).T
    ).reshape(FINGERPRINT_BITS, -1)


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < FINGERPRINT_BITS,
        _ALL_BITS_MASK << lane.clip(0, FINGERPRINT_BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes. Return the indices and lane masks of matching comparisons."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(queries), _ALL_BITS_MASK * np.uint64(bias >> bit & 1))
        for bit in range(width)
    ]
    candidates = np.arange(len(queries))
    for plane in range(0, FINGERPRINT_BITS, 2):
        a, b = (
            planes[p][blocks]
            ^ (queries >> np.uint64(p) & np.uint64(1)) * _ALL_BITS_MASK
            for p in (plane, plane + 1)
        )
        # Use a carry-save adder to add two difference planes to the lowest counter bit, then propagate the carry.
        partial_sum = a ^ b
        carry, counters[0] = (
            a & b | partial_sum & counters[0],
            counters[0] ^ partial_sum,
        )
        for bit in range(1, width):
            carry, counters[bit] = carry & counters[bit], carry ^ counters[bit]
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            candidates, queries, blocks, lanes = (
                candidates[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            counters = [counter[active] for counter in counters]
    return candidates, lanes
