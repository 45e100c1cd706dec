"""Rule-based quality filters for documents that are too short or too repetitive.

A suffix array over each text's words finds all maximal repeats at once, regardless of length.
Documents are evaluated independently, so the job takes one pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import (
    run_offsets,
    reduce_runs,
    sliced_udf,
    struct_array,
    encode_utf8,
    with_struct_fields,
)
from postloom.llm.suffix_array import maximal_repeats
from postloom.llm.words import TextBytes, Words, line_counts

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_covered_words long, longest_repeat long"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_quality_rules`. Lengths are in words, ratios in per cent.

    ``passage_words`` is longer than a sentence, since good texts may repeat a caption or a
    closing line.
    """

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    passage_words: int = 20
    max_covered_percent: int = 30
    max_longest_repeat: int = 200


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics computed over each row's full text, and a ``kept`` flag.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated n-gram of length ``window_words``. All
      occurrences count, including the first and any that overlap.
    - ``n_covered_words``: the same for n-grams of length ``passage_words``.
    - ``longest_repeat``: length in words of the longest repeated sequence.
    - ``base_failed``: too few words, or too high a ratio of ``n_repeat_words``.
    - ``kept``: not ``base_failed``, with ``n_covered_words`` and ``longest_repeat`` within limits.

    A value exactly at its threshold passes. Null or empty text has all-zero metrics and fails the
    length check. Duplicate rows get the same result, and empty input returns an empty DataFrame.
    """
    metrics_udf = sliced_udf(partial(_compute_metrics, rules=rules), _METRICS_SCHEMA)
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    is_repetitive = (
        100 * F.col("n_covered_words") > rules.max_covered_percent * n_words
    ) | (F.col("longest_repeat") > rules.max_longest_repeat)
    flags = {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    return with_struct_fields(docs, metrics_udf(encode_utf8(text_col))).withColumns(
        flags
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = Words.of(texts)
    vocabulary = TextBytes.of(words.vocabulary)
    # Terminate each text with a unique sentinel.
    terminated = np.insert(
        words.scoped_codes(), run_offsets(words.counts)[1:], ~np.arange(len(texts))
    )
    starts, ends = maximal_repeats(terminated)
    offsets = run_offsets(words.counts + 1)

    def count_covered_words(min_length: int) -> np.ndarray:
        is_long_enough = ends - starts >= min_length
        span_starts = starts[is_long_enough]
        span_ends = ends[is_long_enough]
        newly_covered = span_ends - np.maximum(
            span_starts, np.append(0, span_ends)[:-1]
        )
        return reduce_runs(
            newly_covered, np.diff(np.searchsorted(span_starts, offsets))
        )

    n_repeats = np.diff(np.searchsorted(starts, offsets))
    return struct_array(
        n_words=words.counts,
        word_chars=words.total(vocabulary.code_points()),
        n_symbols=words.total(vocabulary.count(SYMBOLS)),
        n_dup_lines=line_counts(texts)[1],
        n_repeat_words=count_covered_words(rules.window_words),
        n_covered_words=count_covered_words(rules.passage_words),
        longest_repeat=reduce_runs(ends - starts, n_repeats, np.maximum),
    )
