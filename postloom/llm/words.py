"""Vectorized byte and word operations on batches of text. Words are split on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postloom.llm.batches import run_offsets, run_indices, run_start_mask, reduce_runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TextBytes:
    """A batch of texts stored as one contiguous UTF-8 buffer, with the byte length of each."""

    data: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        texts = texts.cast(pa.large_binary())
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.empty(0, np.int64))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            np.diff(offsets),
        )

    def count(self, characters: bytes) -> np.ndarray:
        """Count the bytes in each text that appear in ``characters``."""
        byte_mask = np.zeros(256, bool)
        byte_mask[list(characters)] = True
        return reduce_runs(byte_mask[self.data], self.lengths)

    def code_points(self) -> np.ndarray:
        return self.lengths - self.count(bytes(range(0x80, 0xC0)))

    def to_arrow(self, data_type: pa.DataType) -> pa.Array:
        """Return the texts as a zero-copy ``large_string`` or ``large_binary`` array."""
        buffers = [
            None,
            pa.py_buffer(run_offsets(self.lengths)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self.lengths), buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: flat ``codes`` into a shared ``vocabulary``.

    This lets word-level values be computed once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_ascii: bool = False) -> Words:
        strings = TextBytes.of(texts).to_arrow(pa.large_string())
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(strings) if lower_ascii else strings
        )
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary())
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
        counts = reduce_runs(is_word, pc.list_value_length(tokens).to_numpy())
        return cls(vocabulary, codes[is_word].astype(np.int64), counts)

    def spellings(self) -> list[bytes]:
        """Return the vocabulary as a Python list."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)

    def total(self, vocab_values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``vocab_values`` over each text's words, summing by default."""
        return reduce_runs(vocab_values[self.codes], self.counts, combine)

    def scoped_codes(self) -> np.ndarray:
        """Return a composite (text, word) key for each word occurrence, ordered by text."""
        return run_indices(self.counts) * len(self.vocabulary) + self.codes

    def distinct(self) -> Words:
        """Deduplicate the words within each text."""
        size = len(self.vocabulary)
        return Words(
            self.vocabulary, *self.distinct_values(np.arange(size), max(size, 1))
        )

    def distinct_values(
        self, vocab_values: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened distinct values of each text, and their number per text.

        ``vocab_values`` holds one value per vocabulary entry, each below ``limit``.
        """
        keys = np.sort(run_indices(self.counts) * limit + vocab_values[self.codes])
        text_ids, values = np.divmod(keys[run_start_mask(keys)], limit)
        return values, np.bincount(text_ids, minlength=len(self.counts))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for i, text in enumerate(texts.to_numpy(zero_copy_only=False)):
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts[:, i] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]
