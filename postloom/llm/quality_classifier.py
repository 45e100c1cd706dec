"""Quality classifier: a factorisation machine over word, structure and metadata features.

Low-rank pairwise terms capture feature interactions: a low share of distinct words is normal in a
long text but suspicious in a short one. The model is fitted on a bounded sample and has a fixed
size, so scoring the corpus takes one pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import (
    list_array,
    run_start_mask,
    reduce_runs,
    sliced_udf,
    struct_array,
    encode_utf8,
    with_struct_fields,
)
from postloom.llm.factorisation import FactorisationMachine, SparseRows
from postloom.llm.training import sample_labelled_docs, logistic
from postloom.llm.words import TextBytes, Words, line_counts

_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]\\^~=+_",
)
_LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
_N_STATISTICS = 7 + len(_CHARACTER_CLASSES)
_METADATA_BUCKETS = 1 << 10
_MIN_STD = 0.05
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityModel:
    """The fitted model returned by :func:`fit_quality_model`."""

    space: _FeatureSpace
    machine: FactorisationMachine


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 20_000,
    word_buckets: int = 1 << 14,
    rank: int = 8,
) -> QualityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``label`` (1 means good).

    ``metadata`` holds categorical expressions over the documents; null is its own category.
    Features of at most ``max_examples`` full texts are collected to the driver, each with at most
    ``word_buckets`` word features. With no training examples, every score is 0.5.
    """
    inputs = {"text": encode_utf8("text"), "metadata": _hash_metadata(metadata)}
    features_udf = sliced_udf(
        partial(_extract_features, word_buckets=word_buckets),
        "words array<int>, statistics array<double>",
    )
    sample = sample_labelled_docs(docs, labels, inputs, max_examples)
    examples = (
        sample.withColumn("text", features_udf("text")).toArrow().sort_by("doc_id")
    )
    features, hashed_metadata = (examples[name].combine_chunks() for name in inputs)
    space = _FeatureSpace.around(_statistics_matrix(features), word_buckets)

    def build_batch(indices: np.ndarray) -> SparseRows:
        return space.rows(features.take(indices), hashed_metadata.take(indices))

    targets = examples["label"].to_numpy()
    return QualityModel(
        space, FactorisationMachine.fit(build_batch, targets, space.size, rank)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, metadata: Sequence[Column] = ()
) -> DataFrame:
    """Add ``score``, the probability that a row's full ``text`` is of good quality.

    ``metadata`` must match the expressions used for fitting. Null text is scored as an empty
    string. Rows with the same text and metadata get identical scores regardless of partitioning.
    Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array, hashed_metadata: pa.Array) -> pa.StructArray:
        rows = model.space.rows(
            _extract_features(texts, model.space.word_buckets), hashed_metadata
        )
        return struct_array(score=logistic(model.machine.margins(rows)))

    return with_struct_fields(
        docs,
        sliced_udf(score_batch, "score double")(
            encode_utf8("text"), _hash_metadata(metadata)
        ),
    )


def text_metadata() -> list[Column]:
    """Return metadata derived from the text alone: its log2 size bucket and an ASCII-only flag."""
    text = F.coalesce("text", F.lit(""))
    return [
        F.floor(F.log2(F.octet_length(text) + 1)),
        F.octet_length(text) == F.length(text),
    ]


@dataclass(frozen=True)
class _FeatureSpace:
    """Feature vector layout: word buckets, then standardised statistics, then metadata buckets."""

    word_buckets: int
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def around(cls, statistics: np.ndarray, word_buckets: int) -> _FeatureSpace:
        sample = statistics if len(statistics) else np.zeros((1, _N_STATISTICS))
        return cls(
            word_buckets, sample.mean(axis=0), np.maximum(sample.std(axis=0), _MIN_STD)
        )

    @property
    def size(self) -> int:
        return self.word_buckets + _N_STATISTICS + _METADATA_BUCKETS

    def rows(self, features: pa.StructArray, metadata: pa.ListArray) -> SparseRows:
        words = features.field("words")
        n_words = pc.list_value_length(words).to_numpy()
        z_scores = (_statistics_matrix(features) - self.centre) / self.spread
        categories = metadata.flatten().to_numpy()
        return SparseRows.side_by_side(
            SparseRows(
                words.flatten().to_numpy(), np.repeat(n_words, n_words) ** -0.5, n_words
            ),
            SparseRows(
                np.tile(self.word_buckets + np.arange(_N_STATISTICS), len(words)),
                z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE).ravel(),
                np.full(len(words), _N_STATISTICS),
            ),
            SparseRows(
                self.word_buckets + _N_STATISTICS + categories,
                np.ones(len(categories)),
                pc.list_value_length(metadata).to_numpy(),
            ),
        )


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata)]
    return F.array(*[F.pmod(value, _METADATA_BUCKETS) for value in hashes]).cast(
        "array<int>"
    )


def _statistics_matrix(features: pa.StructArray) -> np.ndarray:
    return features.field("statistics").flatten().to_numpy().reshape(-1, _N_STATISTICS)


def _extract_features(texts: pa.Array, word_buckets: int) -> pa.StructArray:
    words = Words.of(texts)
    buckets = (words.hashes() % word_buckets).astype(np.int64)
    distinct_buckets, n_distinct = words.distinct_values(buckets, word_buckets)
    statistics = _structural_statistics(texts, words)
    return struct_array(
        words=list_array(n_distinct, distinct_buckets.astype(np.int32)),
        statistics=list_array(np.full(len(texts), _N_STATISTICS), statistics.ravel()),
    )


def _structural_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    vocabulary = TextBytes.of(words.vocabulary)
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(words.total(vocabulary.code_points()), 1)
    n_lines, n_repeated_lines = line_counts(texts)
    ratios = [
        words.distinct().counts / n_words,
        reduce_runs(~run_start_mask(words.scoped_codes()), words.counts) / n_words,
        words.total(vocabulary.count(_LETTERS) == 0) / n_words,
        n_repeated_lines / np.maximum(n_lines, 1),
        *(
            words.total(vocabulary.count(char_class)) / n_characters
            for char_class in _CHARACTER_CLASSES
        ),
    ]
    lengths = [n_words, n_characters / n_words, n_words / np.maximum(n_lines, 1)]
    return np.column_stack([*np.sqrt(ratios), *np.log(lengths)])
