"""Part-of-speech tagging from a lexicon with one (``word``, ``pos``) row per word sense."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.schemas import PARTS_OF_SPEECH


def word_classes(lexicon: DataFrame) -> DataFrame:
    """Return one row per word, with a flag for each part of speech."""
    flags = [F.bool_or(F.col("pos") == pos).alias(pos) for pos in PARTS_OF_SPEECH]
    return lexicon.groupBy("word").agg(*flags)


def tag_parts_of_speech(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the four part-of-speech flags; all are false if ``word`` is not in the lexicon.

    Intended for input already aggregated by word, so the join key is not skewed. Spark
    broadcasts the lexicon if it is small enough and shuffles it otherwise.
    """
    tagged = words.join(word_classes(lexicon), "word", "left")
    return tagged.fillna(False, PARTS_OF_SPEECH).select(
        *words.columns, *PARTS_OF_SPEECH
    )


def with_known_flag(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a ``known`` flag to distinct words, indicating an exact match in the lexicon."""
    known_words = lexicon.select("word", F.lit(True).alias("known")).distinct()
    return words.join(known_words, "word", "left").fillna(False, ["known"])
