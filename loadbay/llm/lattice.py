"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from loadbay.llm.batches import lengths_to_offsets, ranges, utf8_bytes

# Longer words are segmented in parts of this size, to bound the sequential steps per pass.
PART_BYTES = 512


class PieceTrie:
    """Trie of byte-string pieces. Includes every single byte so that any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        nodes = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if no piece has that prefix."""
        return self._steps.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """Segmentation graph for non-empty words, with a state per byte boundary and an edge per piece.

    Edges are grouped by end position within the word and by length. Edges in a group never share a
    state, so a pass processes each group across all words in one vectorized step.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = utf8_bytes(words)
        positions = ranges(0, np.diff(offsets)) % PART_BYTES
        bounds = np.append(np.flatnonzero(positions == 0), len(data))
        part_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self._first_part = np.searchsorted(bounds, offsets)
        self._states = lengths_to_offsets(np.diff(bounds) + 1)

        edge_groups = {}
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        stop = bounds[part_ids + 1]
        for length in range(1, PART_BYTES + 1):
            node = trie.step(node, data[start + length - 1])
            piece = trie.piece_at[node]
            matches = np.flatnonzero(piece >= 0)
            matches = matches[
                np.argsort(positions[start[matches]].astype(np.uint16), kind="stable")
            ]
            match_start = start[matches]
            piece = piece[matches]
            source = match_start + part_ids[match_start]
            for pos, (low, high) in enumerate(
                pairwise(lengths_to_offsets(np.bincount(positions[match_start])))
            ):
                if high > low:
                    edge_groups[pos + length, length] = (
                        source[low:high],
                        length,
                        piece[low:high],
                    )
            can_extend = (node > 0) & (start + length < stop)
            start = start[can_extend]
            node = node[can_extend]
            stop = stop[can_extend]
            if not len(start):
                break
        self._groups = [edge_groups[key] for key in sorted(edge_groups)]

    def _blank(self, log_probs: np.ndarray, initial_states: np.ndarray) -> np.ndarray:
        scores = np.full(
            (self._states[-1], *log_probs.shape[1:]), -np.inf, log_probs.dtype
        )
        scores[initial_states] = 0
        return scores

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = self._blank(log_probs, self._states[:-1])
        for source, length, piece in self._groups:
            target = source + length
            path_scores = log_alpha.take(source, axis=0) + log_probs.take(piece, axis=0)
            # Single-byte edges come first and initialize every target; longer edges accumulate.
            if length > 1:
                path_scores = np.logaddexp(log_alpha.take(target, axis=0), path_scores)
            log_alpha[target] = path_scores
        return log_alpha

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Sum over all segmentations: return words x models for `log_probs` of pieces x models."""
        part_scores = self._forward(log_probs)[self._states[1:] - 1]
        return np.add.reduceat(part_scores, self._first_part[:-1])

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, weighting segmentations by posterior."""
        log_alpha = self._forward(log_probs)
        end_states = self._states[1:] - 1
        log_beta = self._blank(log_probs, end_states)
        log_beta[end_states] = (
            np.log(np.repeat(word_counts, np.diff(self._first_part)))
            - log_alpha[end_states]
        )
        counts = np.zeros(len(log_probs))
        for source, length, piece in reversed(self._groups):
            suffix_scores = log_probs[piece] + log_beta[source + length]
            log_beta[source] = np.logaddexp(log_beta[source], suffix_scores)
            np.add.at(
                counts,
                piece,
                np.exp(log_alpha[source] + suffix_scores, dtype=np.float64),
            )
        return counts
