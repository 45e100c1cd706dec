"""Byte-level BPE encoding and decoding, using an existing file of merge ranks.

Each task pre-tokenizes a few megabytes of text at a time and encodes each distinct piece once; see
:mod:`postloom.llm.merge_tree`. The fixed-size vocabulary is serialized with the tasks, and no
shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from postloom.llm.batches import (
    limit_arrow_batch_size,
    list_array,
    reduce_runs,
    sliced_udf,
    encode_utf8,
)
from postloom.llm.merge_tree import MergeRanks
from postloom.llm.words import TextBytes

# GPT-2 pre-tokenization pattern. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer that uses merge ranks as token IDs. It has no special tokens."""

    tokens: pa.Array
    merges: MergeRanks
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        return cls(tokens, MergeRanks.of(ranks), pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a file with one Base64 token and its rank per line. Executors don't need the file."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 byte string as a list of token IDs."""
        split = regex.compile(self.pattern).findall
        text_pieces = [
            pa.array(split(text.decode()), pa.large_binary())
            for text in texts.to_pylist()
        ]
        pieces = (
            pa.chunked_array(text_pieces, pa.large_binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        n_pieces = np.fromiter(map(len, text_pieces), np.int64)
        n_ids = reduce_runs(pc.list_value_length(ids).to_numpy(), n_pieces)
        return list_array(n_ids, ids.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            raise ValueError(
                f"id {flat_ids.filter(tokens.is_null())[0]} is not in the vocabulary"
            )
        token_bytes = TextBytes.of(tokens)
        lengths = reduce_runs(
            token_bytes.lengths, pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return (
            TextBytes(token_bytes.data, lengths)
            .to_arrow(pa.large_binary())
            .cast(pa.binary())
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        # A piece in the vocabulary maps directly to its ID, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        unmatched = TextBytes.of(pieces.filter(~in_vocab))
        merged = self.merges.merge(unmatched.data, unmatched.lengths)

        lengths = np.ones(len(pieces), np.int64)
        lengths[~in_vocab] = reduce_runs(merged >= 0, unmatched.lengths)
        ids = np.repeat(vocab_ids, lengths)
        ids[ids < 0] = merged[merged >= 0]
        return list_array(lengths, ids)


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Tokenize each row's full text and add the result as ``token_ids``.

    Null or empty text produces no tokens. When pairs tie on rank, the leftmost is merged first.
    Duplicate rows are encoded identically, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encode_udf = sliced_udf(tokenizer.encode, "array<int>", _SLICE_BYTES)
    return docs.withColumn("token_ids", encode_udf(encode_utf8(text_col)))


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column. Cast it to string to get the text.

    A null list decodes to empty bytes. An out-of-vocabulary ID fails the job.
    """
    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", sliced_udf(tokenizer.decode, "binary")(ids_col))
