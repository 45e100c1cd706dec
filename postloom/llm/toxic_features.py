"""Dense toxicity features: lexicon matches, second-person targeting and writing style.

A term is either a normalised word or a stem, written as a prefix followed by ``*``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postloom.llm.batches import (
    list_array,
    run_offsets,
    run_indices,
    run_start_mask,
    reduce_runs,
    struct_array,
)
from postloom.llm.words import TextBytes, Words

# Forms of "you" in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself youre u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú ti tus usted ustedes vosotros
""".split()

FEATURE_SCHEMA = (
    "terms array<int>, uses array<long>, aimed array<long>, style array<double>"
)
STRENGTH_TIERS = (0.55, 0.7, 0.85)

_STEM_LENGTHS = (4, 5, 7)
_SECOND_PERSON_WINDOW = 4
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_TRIM_CHARS = string.punctuation + "«»“”„‘’¿¡…"
_N_STYLE_FEATURES = 7
_COUNT_COLUMNS = ["term", "texts", "toxic"]


@dataclass(frozen=True)
class TermMatches:
    """Flattened term matches for a batch of texts, plus lexicon-independent style features."""

    terms: np.ndarray
    uses: np.ndarray
    aimed: np.ndarray
    lengths: np.ndarray
    style: np.ndarray

    @classmethod
    def of(cls, features: pa.StructArray) -> TermMatches:
        terms, counts, targeted, style = (
            field.flatten().to_numpy() for field in features.flatten()
        )
        lengths = pc.list_value_length(features.field("terms")).to_numpy()
        return cls(
            terms, counts, targeted, lengths, style.reshape(-1, _N_STYLE_FEATURES)
        )


@dataclass(frozen=True)
class Lexicon:
    """Per-term toxicity strengths (at most 1), with flags for stems and seed terms."""

    strengths: np.ndarray
    is_stem: np.ndarray
    is_given: np.ndarray

    def features(self, matches: TermMatches) -> np.ndarray:
        """Build a dense feature matrix with one row per text."""
        n_words = np.maximum(matches.style[:, 0], 1)
        strength = self.strengths[matches.terms]
        is_stem = self.is_stem[matches.terms]
        is_seed = self.is_given[matches.terms]
        tiers = [
            mask & (strength >= threshold)
            for mask in (~is_stem, is_stem)
            for threshold in STRENGTH_TIERS
        ]
        columns = [
            reduce_runs(
                matches.aimed * (is_seed | (strength >= STRENGTH_TIERS[1])),
                matches.lengths,
            )
        ]
        for term_mask in (is_seed, *tiers):
            columns.append(reduce_runs(term_mask, matches.lengths))
            columns.append(
                reduce_runs(matches.uses * term_mask, matches.lengths) / n_words
            )
        return np.column_stack([*columns, matches.style])


def describe(texts: pa.Array, terms: pa.Array) -> pa.StructArray:
    """Extract each text's term counts, counts near a second-person pronoun, and style features."""
    words = Words.of(texts)
    normalised, is_obfuscated = normalise_words(words.vocabulary)
    is_second_person = _is_in(normalised, pa.array(SECOND_PERSON))
    word_to_text = run_indices(words.counts)
    text_offsets = run_offsets(words.counts)

    positions_by_form, term_ids_by_form = [], []
    for forms in _word_forms(normalised):
        term_ids = pc.index_in(forms, terms.cast(forms.type)).fill_null(-1).to_numpy()
        positions_by_form.append(np.flatnonzero((term_ids >= 0)[words.codes]))
        term_ids_by_form.append(term_ids[words.codes[positions_by_form[-1]]])
    positions = np.concatenate(positions_by_form)
    term_ids = np.concatenate(term_ids_by_form)
    text_ids = word_to_text[positions]
    pronoun_prefix_sums = run_offsets(is_second_person[words.codes])
    start = np.maximum(positions - _SECOND_PERSON_WINDOW, text_offsets[text_ids])
    end = np.minimum(positions + _SECOND_PERSON_WINDOW + 1, text_offsets[text_ids + 1])
    is_targeted = pronoun_prefix_sums[end] > pronoun_prefix_sums[start]

    keys, inverse, counts = np.unique(
        text_ids << 32 | term_ids, return_inverse=True, return_counts=True
    )
    lengths = np.bincount(keys >> 32, minlength=len(texts))
    style = _style_features(words, is_second_person, is_obfuscated)
    return struct_array(
        terms=list_array(lengths, keys.astype(np.int32)),
        uses=list_array(lengths, counts),
        aimed=list_array(
            lengths, np.bincount(inverse[is_targeted], minlength=len(keys))
        ),
        style=list_array(np.full(len(texts), _N_STYLE_FEATURES), style.ravel()),
    )


def count_terms(texts: pa.Array, labels: np.ndarray) -> pa.Table:
    """Return the document frequency of each ``term``, across all ``texts`` and ``toxic`` ones."""
    words = Words.of(texts).distinct()
    tables = []
    for forms in _word_forms(normalise_words(words.vocabulary)[0]):
        encoded = forms.dictionary_encode(null_encoding="encode")
        n_terms = len(encoded.dictionary)
        term_ids, terms_per_text = words.distinct_values(
            encoded.indices.to_numpy(), max(n_terms, 1)
        )
        toxic_term_ids = term_ids[np.repeat(labels == 1, terms_per_text)]
        counts = [
            np.bincount(ids, minlength=n_terms) for ids in (term_ids, toxic_term_ids)
        ]
        tables.append(
            pa.table([encoded.dictionary.cast(pa.string()), *counts], _COUNT_COLUMNS)
        )
    return pa.concat_tables(tables).filter(pc.field("term") != "")


def normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased, deobfuscated words and a mask of those that were obfuscated.

    ``ID10T!``, ``i.d.i.o.t`` and ``idiooot`` all become ``idiot``. Numbers are not decoded as
    leetspeak.
    """
    trimmed = TextBytes.of(
        pc.utf8_trim(pc.utf8_lower(words.cast(pa.large_string())), _TRIM_CHARS)
    )
    word_ids = run_indices(trimmed.lengths)
    has_letter = trimmed.count(string.ascii_lowercase.encode()) > 0
    data = np.where(has_letter[word_ids], _LEETSPEAK_TABLE[trimmed.data], trimmed.data)
    is_repeat = (
        ~(run_start_mask(data) | run_start_mask(word_ids))
        & (data >= ord("a"))
        & (data <= ord("z"))
    )
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    keep_mask = ~is_elongated & ~np.isin(
        data, list(string.punctuation.encode()), kind="table"
    )
    is_obfuscated = (
        reduce_runs(~keep_mask | (data != trimmed.data), trimmed.lengths) > 0
    )
    normalised = TextBytes(data[keep_mask], reduce_runs(keep_mask, trimmed.lengths))
    return normalised.to_arrow(pa.large_string()), is_obfuscated & has_letter


def _word_forms(words: pa.Array) -> list[pa.Array]:
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater(lengths, n), pc.utf8_replace_slice(words, n, 1 << 40, "*"), None
        )
        for n in _STEM_LENGTHS
    ]
    return [words, *stems]


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set.cast(words.type)).to_numpy(zero_copy_only=False)


def _style_features(
    words: Words, is_second_person: np.ndarray, is_obfuscated: np.ndarray
) -> np.ndarray:
    """Return each text's word count, followed by the per-word rate of each style signal."""
    vocabulary = TextBytes.of(words.vocabulary)
    is_uppercase = pc.utf8_is_upper(vocabulary.to_arrow(pa.large_string()))
    signals = (
        is_second_person,
        is_obfuscated,
        is_uppercase.to_numpy(zero_copy_only=False) & (vocabulary.lengths > 2),
        vocabulary.count(string.ascii_uppercase.encode()),
        vocabulary.count(b"!?"),
        vocabulary.count(string.punctuation.encode()),
    )
    rates = [words.total(values) / np.maximum(words.counts, 1) for values in signals]
    return np.column_stack([words.counts, *rates])
