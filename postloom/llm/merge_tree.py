"""The byte-pair encoding (BPE) merge loop, implemented with segment trees over byte positions.

Each leaf packs the rank of the pair starting at its position (high bits) with that position (low
bits). Each internal node stores the minimum of its children, so the root identifies the leftmost
pair with the lowest rank. A merge updates three leaves: those of the two merged tokens and that of
the preceding token. A piece of n bytes therefore takes O(n log n) steps in the worst case.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from postloom.llm.batches import run_offsets, concat_ranges

_NO_TOKEN = -1
_NO_RANK = (1 << 31) - 1
_POSITION_MASK = (1 << 32) - 1
_NO_PAIR = _NO_RANK << 32
_CELLS_PER_BATCH = 1 << 17
_MIN_VECTORIZED_BATCH_SIZE = 16


@dataclass(frozen=True)
class MergeRanks:
    """Lookup tables for the token of each byte and the rank of each mergeable token pair."""

    byte_tokens: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> MergeRanks:
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = np.array([*merges, (_NO_PAIR, _NO_RANK)], np.int64).T.copy()
        return cls(
            np.array([ranks[bytes([byte])] for byte in range(256)]), pairs, pair_ranks
        )

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the packed leaf values for token pairs. Accepts arrays or scalars."""
        keys = left << 32 | right
        indices = self.pairs.searchsorted(keys)
        return (
            self.ranks[(self.pairs[indices] == keys) * (indices + 1) - 1] << 32
            | positions
        )

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE to concatenated pieces. Return the token starting at each byte, or -1."""
        tokens = self.byte_tokens[data]
        starts = run_offsets(lengths)
        # Each tree is wider than its piece, so the padding acts as a sentinel for both ends.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            pieces = np.flatnonzero(widths == width)
            batch_size = max(_CELLS_PER_BATCH // width, 1)
            for batch in np.split(pieces, range(batch_size, len(pieces), batch_size)):
                cells = concat_ranges(np.arange(len(batch)) * width, lengths[batch])
                byte_positions = concat_ranges(starts[batch], lengths[batch])
                padded = np.full(len(batch) * width, _NO_TOKEN)
                padded[cells] = tokens[byte_positions]
                _MergeForest(self, padded, width).merge()
                tokens[byte_positions] = padded[cells]
        return tokens


class _MergeForest:
    """Equal-width segment trees, one per piece. Updates ``tokens`` (one cell per leaf) in place."""

    def __init__(self, ranks: MergeRanks, tokens: np.ndarray, width: int):
        self.ranks = ranks
        self.tokens = tokens
        self.width = width
        cells = np.arange(len(tokens)).reshape(-1, width)
        self.after, self.before = (
            np.roll(cells, shift, axis=1).ravel() for shift in (-1, 1)
        )
        trees = np.empty((len(cells), 2 * width), np.int64)
        trees[:, width:] = ranks.leaves(tokens[cells], tokens[self.after[cells]], cells)
        for start in width >> np.arange(1, width.bit_length()):
            children = trees[:, 2 * start : 4 * start]
            trees[:, start : 2 * start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = trees.ravel()
        self.origins = 2 * cells[:, 0]

    def merge(self) -> None:
        """Apply all merges. Both paths are equivalent; vectorizing only helps for many pieces."""
        if len(self.origins) >= _MIN_VECTORIZED_BATCH_SIZE:
            self._merge_in_step()
        else:
            for offset in self.origins.tolist():
                self._merge_alone(offset)

    def _merge_in_step(self) -> None:
        nodes, offsets = self.nodes, self.origins
        while len(offsets := offsets[nodes[offsets + 1] < _NO_PAIR]):
            for cell, value in self._join(
                nodes[offsets + 1], self.tokens, self.before, self.after
            ):
                node = cell - offsets // 2 + self.width
                for _ in range(self.width.bit_length() - 1):
                    nodes[offsets + node] = value
                    value = np.minimum(value, nodes[offsets + (node ^ 1)])
                    node >>= 1
                nodes[offsets + 1] = value

    def _merge_alone(self, offset: int) -> None:
        nodes = memoryview(self.nodes[offset : offset + 2 * self.width])
        views = [
            memoryview(values) for values in (self.tokens, self.before, self.after)
        ]
        while nodes[1] < _NO_PAIR:
            for cell, value in self._join(nodes[1], *views):
                node = cell - offset // 2 + self.width
                value = int(value)
                while node and nodes[node] != value:
                    nodes[node] = value
                    if (sibling := nodes[node ^ 1]) < value:
                        value = sibling
                    node >>= 1

    def _join(self, root, tokens, prev_cell, next_cell) -> list[tuple]:
        """Merge the pair at the root of one or more trees and return the leaf updates."""
        token, cell = root >> 32, root & _POSITION_MASK
        removed, left = next_cell[cell], prev_cell[cell]
        right = next_cell[removed]
        tokens[cell], tokens[removed] = token, _NO_TOKEN
        next_cell[cell], prev_cell[right] = right, cell
        return [
            (removed, _NO_PAIR),
            (cell, self.ranks.leaves(token, tokens[right], cell)),
            (left, self.ranks.leaves(tokens[left], token, left)),
        ]
