"""Convert texts to sets of word shingles, lowercasing ASCII letters only.

A text with fewer words than the shingle width yields a single shingle of all its words. A text
with no words yields none.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from postloom.llm.batches import run_offsets, concat_ranges, run_start_mask, reduce_runs
from postloom.llm.words import Words, splitmix64_mix


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in one flat array, with the shingle count per text."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Encode shingles as 64-bit hashes that are consistent across tasks."""
        words = Words.of(texts, lower_ascii=True)
        hashes = words.hashes()[words.codes]
        return cls._of(
            hashes, words.counts, width, lambda acc, word: splitmix64_mix(acc) + word
        )

    @classmethod
    def numbered(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Encode shingles as small, collision-free ids, comparable only within these texts."""
        words = Words.of(texts, lower_ascii=True)

        def combine(acc: np.ndarray, word: np.ndarray) -> np.ndarray:
            return np.unique(acc << 32 | word, return_inverse=True)[1]

        return cls._of(words.codes + 1, words.counts, width, combine)

    @classmethod
    def _of(
        cls,
        words: np.ndarray,
        counts: np.ndarray,
        width: int,
        combine: Callable[..., np.ndarray],
    ) -> ShingleSets:
        padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        padded = np.insert(words, np.repeat(run_offsets(counts)[1:], padding), 0)
        n_windows = np.maximum(counts + padding - width + 1, 0)
        starts = concat_ranges(run_offsets(counts + padding)[:-1], n_windows)
        tokens = padded[starts]
        for step in range(1, width):
            tokens = combine(tokens, padded[starts + step])

        offsets = run_offsets(n_windows)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            tokens[start:end].sort()
        is_first = run_start_mask(tokens)
        is_first[offsets[:-1][n_windows > 0]] = True
        return cls(tokens[is_first], reduce_runs(is_first, n_windows))

    def of_texts(self, indices: np.ndarray) -> np.ndarray:
        """Return the concatenated tokens of the texts at ``indices``."""
        return self.tokens[
            concat_ranges(run_offsets(self.sizes)[indices], self.sizes[indices])
        ]
