"""Subword segmentation lattices for batches of words, with forward-backward inference over all segmentations."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from moodmarket.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_offsets,
)
from moodmarket.llm.batches import byte_lengths

_SYMBOL_BITS = 9
_END_OF_WORD = 256


class Vocabulary:
    """A trie of byte-string tokens. Includes all single bytes, so any word can be segmented."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        self.pieces = sorted({*tokens, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = sorted(
            {token[:end] for token in self.pieces for end in range(1, len(token) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate([*prefixes, b""])}
        self.root = node_ids[b""]
        # A node's ID is the position of its incoming transition in this index.
        self.steps = pd.Index(
            [node_ids[prefix[:-1]] << _SYMBOL_BITS | prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[node_ids[token] for token in self.pieces]] = np.arange(
            len(self.pieces)
        )


class Lattice:
    """A segmentation graph with a node before each byte and after each word, and an edge per token occurrence."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        self.n_nodes = byte_lengths(words) + 1
        offsets = lengths_to_offsets(self.n_nodes)
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        symbols = np.frombuffer(
            b"\0".join([*words.cast(pa.binary()).to_pylist(), b""]), np.uint8
        ).astype(np.int16)
        symbols[self.lasts] = _END_OF_WORD
        edges = _find_pieces(symbols, vocabulary)
        # Edges with the same in-word offset and length share no nodes, so they are processed as one vectorized batch.
        depths = ranges(0, self.n_nodes).astype(
            np.min_scalar_type(self.n_nodes.max(initial=0))
        )[edges[0]]
        sort_indices = np.argsort(depths, kind="stable")
        self.starts, self.ends, self.pieces = edges.take(sort_indices, axis=1)
        self.waves = [
            slice(*bounds)
            for bounds in pairwise(
                run_offsets(depths[sort_indices], self.ends - self.starts).tolist()
            )
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for each model column in `log_probs`."""
        return self._sweep(log_probs, self.firsts, self.starts, self.ends, self.waves)[
            self.lasts
        ]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each token's expected count under a single model, weighted by `word_counts`."""
        forward = self._sweep(
            log_probs, self.firsts, self.starts, self.ends, self.waves
        )
        backward = self._sweep(
            log_probs, self.lasts, self.ends, self.starts, reversed(self.waves)
        )
        log_scale = (np.log(word_counts) - forward[self.lasts])[
            lengths_to_parent_indices(self.n_nodes)
        ]
        posteriors = np.exp(
            (forward + log_scale)[self.starts]
            + log_probs[self.pieces]
            + backward[self.ends]
        )
        return np.bincount(self.pieces, posteriors, len(log_probs))

    def _sweep(
        self,
        log_probs: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        edge_batches: Iterable[slice],
    ) -> np.ndarray:
        """Run the forward algorithm: return the log total probability of all paths to each node from its start node."""
        log_totals = np.full((self.n_nodes.sum(), *log_probs.shape[1:]), -np.inf)
        log_totals[start_nodes] = 0
        for batch in edge_batches:
            incoming = log_totals.take(sources[batch], axis=0) + log_probs.take(
                self.pieces[batch], axis=0
            )
            log_totals[targets[batch]] = np.logaddexp(
                log_totals.take(targets[batch], axis=0), incoming
            )
        return log_totals


def _find_pieces(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Traverse the trie from all positions at once and return each edge's start, end and token ID, shortest first."""
    starts = np.arange(len(symbols), dtype=np.int32)
    nodes = np.full(len(symbols), vocabulary.root)
    edges, length = [np.empty((3, 0), np.int32)], 0
    while len(starts):
        nodes = vocabulary.steps.get_indexer(
            nodes << _SYMBOL_BITS | symbols[starts + length]
        )
        starts = starts[nodes >= 0]
        nodes = nodes[nodes >= 0]
        length = length + 1
        token_ids = vocabulary.piece_at[nodes]
        matches = np.flatnonzero(token_ids >= 0)
        edges.append([starts[matches], starts[matches] + length, token_ids[matches]])
    return np.hstack(edges)
