"""Match tracked terms as literal substrings, with both terms and text in Unicode lowercase."""

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.arrays import prevent_filter_pushdown

MAX_TERM_BYTES = 16 << 20


class TrackedTerms:
    """Matcher for the distinct non-empty values of a table's ``term`` column.

    The terms are compiled into an Aho-Corasick automaton that scans each text once. Matching time
    does not grow with the number of terms, no shuffle is needed, and streaming works like batch.
    Every task holds the automaton, so term lists larger than ``max_bytes`` are rejected.
    """

    def __init__(self, track_terms: DataFrame, max_bytes: int = MAX_TERM_BYTES):
        non_empty_terms = track_terms.filter(F.col("term") != "")
        self.table = non_empty_terms.select(F.lower("term").alias("term")).distinct()
        n_bytes = self.table.agg(F.sum(F.octet_length("term"))).first()[0] or 0
        if n_bytes > max_bytes:
            raise ValueError(
                f"the tracked terms take {n_bytes} bytes; max_bytes is {max_bytes}"
            )
        self.is_empty = not n_bytes
        self._automaton = ahocorasick.Automaton()
        for (term,) in self.table.collect():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def match(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``terms``, an array of the distinct terms found in the text column."""
        return df.withColumn(
            "terms", prevent_filter_pushdown(self._found_in(F.lower(column)))
        )

    def explode_matches(self, df: DataFrame, column: str) -> DataFrame:
        """Return one row per input row and ``term`` found in its text column."""
        return (
            self.match(df, column).withColumn("term", F.explode("terms")).drop("terms")
        )

    def _found_in(self, text: Column) -> Column:
        if self.is_empty:
            return F.array().cast("array<string>")
        automaton = self._automaton

        @F.arrow_udf("array<string>")
        def find_terms(texts: pa.Array) -> pa.Array:
            matches = (automaton.iter(text or "") for text in texts.to_pylist())
            terms = [
                sorted({term for _, term in text_matches}) for text_matches in matches
            ]
            return pa.array(terms, pa.list_(pa.string()))

        return find_terms(text)


def filter_track(
    statuses: DataFrame, terms: TrackedTerms, column: str = "text"
) -> DataFrame:
    """Keep rows that contain a tracked term, adding the number of matched terms as ``n_terms``.

    If no terms are tracked, the filter is disabled and every row is kept.
    """
    with_counts = (
        terms.match(statuses, column)
        .withColumn("n_terms", F.size("terms"))
        .drop("terms")
    )
    return with_counts if terms.is_empty else with_counts.filter(F.col("n_terms") > 0)
