"""Clean a text column and explode it into sentences, words, patterns and hashtags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import tokens
from postloom.functions.arrays import prevent_filter_pushdown
from postloom.functions.cleaners import clean
from postloom.schemas import PATTERN_WORDS, SENTENCES


def clean_text(
    rows: DataFrame, column: str = "mess", keep_dots: bool = True
) -> DataFrame:
    """Apply all nine cleaners to a column. Empty results become null."""
    text = F.col(column)
    cleaned = rows.withColumn(column, clean(text, keep_dots))
    return cleaned.withColumn(column, F.when(text != "", text))


def lowercase_text(
    rows: DataFrame, columns: Sequence[str] = ("mess", "hash")
) -> DataFrame:
    """Convert the given columns to Unicode lowercase."""
    return rows.withColumns({column: F.lower(column) for column in columns})


def drop_null_text(rows: DataFrame, column: str = "mess") -> DataFrame:
    """Drop rows with null text without re-evaluating the column's cleaning expression."""
    return rows.withColumn(column, prevent_filter_pushdown(column)).filter(
        F.col(column).isNotNull()
    )


def explode_sentences(rows: DataFrame, column: str = "mess") -> DataFrame:
    """Explode a cleaned column into one row per sentence, keeping the column name."""
    return rows.withColumn(column, F.explode(tokens.sentences(F.col(column))))


def explode_words(rows: DataFrame, column: str = "mess") -> DataFrame:
    """Return one row per word occurrence, replacing the cleaned column with ``word``."""
    return rows.withColumn("word", F.explode(tokens.words(F.col(column)))).drop(column)


def explode_patterns(rows: DataFrame, column: str = "mess") -> DataFrame:
    """Return one row per word trigram, replacing the cleaned column with ``pattern``."""
    return rows.withColumn("pattern", F.explode(tokens.patterns(F.col(column)))).drop(
        column
    )


def explode_trigrams(rows: DataFrame, column: str = "mess") -> DataFrame:
    """Like :func:`explode_patterns`, with the words in ``first``, ``second`` and ``last``."""
    return split_words(explode_patterns(rows, column), "pattern")


def explode_hashtags(rows: DataFrame, column: str = "hash") -> DataFrame:
    """Return one row per hashtag occurrence, replacing the tag list column with ``word``."""
    return rows.withColumn("word", F.explode(tokens.hashtags(F.col(column)))).drop(
        column
    )


def count_words(sentences: DataFrame, column: str = "mess") -> int:
    """Count the words in all sentences, including duplicates. Scans the input once."""
    return sentences.agg(F.sum(F.size(F.split(column, " ")))).first()[0] or 0


def split_words(
    rows: DataFrame, column: str, names: Sequence[str] = PATTERN_WORDS
) -> DataFrame:
    """Replace a space-delimited column with one column per word, preserving column order."""
    word_columns = [
        F.col(column)[position].alias(name) for position, name in enumerate(names)
    ]
    column_index = rows.columns.index(column)
    return rows.withColumn(column, F.split(column, " ")).select(
        *rows.columns[:column_index], *word_columns, *rows.columns[column_index + 1 :]
    )


def sentence_table(raw: DataFrame, keep_dots: bool = True) -> DataFrame:
    """Return one row per cleaned, lowercase sentence of each raw row. Requires no shuffle.

    If ``keep_dots`` is false, cleaning removes the dots and each post is a single sentence.
    """
    return (
        raw.select(SENTENCES.names)
        .transform(clean_text, keep_dots=keep_dots)
        .transform(lowercase_text)
        .transform(explode_sentences)
    )
