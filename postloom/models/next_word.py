"""Next-word prediction with a trigram language model."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.analysis.grammar import count_bigrams
from postloom.execution import spread
from postloom.models.splits import hold_out_latest_day
from postloom.operators.joins import join_lookup
from postloom.operators.posts import post_texts
from postloom.operators.terms import posts_per_term
from postloom.operators.text import explode_patterns, explode_words, split_words
from postloom.schemas import PATTERN_WORDS
from postloom.sources.scratch import materialize


@dataclass(frozen=True)
class NextWordModel:
    """A trigram model with bigram smoothing for sparse contexts, stored as DataFrames.

    A candidate's score is its trigram count plus ``pair_weight`` times its bigram probability
    given the second word. If the second word is unseen, the model predicts the most frequent word.
    """

    after_two: DataFrame
    after_one: DataFrame
    commonest_word: DataFrame

    @classmethod
    def learn(cls, raw: DataFrame, pair_weight: float = 12.0) -> Self:
        texts = spread(materialize(post_texts(raw).select("text")))
        bigrams = materialize(count_bigrams(texts).toDF("second", "last", "uses"))
        scale = pair_weight / F.sum("uses")
        bigram_best = bigrams.groupBy("second").agg(
            scale.alias("worth"),
            _scored_word(
                F.max("uses") * scale, F.max(F.struct("uses", "last"))["last"]
            ).alias("by_one"),
        )

        trigrams = split_words(
            explode_patterns(texts, "text").groupBy("pattern").count(), "pattern"
        )
        trigrams = join_lookup(
            join_lookup(trigrams, bigrams, ["second", "last"]), bigram_best, "second"
        )
        score = F.col("count") + F.col("uses") * F.col("worth")
        trigram_best = trigrams.groupBy("first", "second").agg(
            F.max(_scored_word(score, F.col("last"))).alias("by_two")
        )

        word_counts = explode_words(texts, "text").groupBy("word").count()
        top_word = word_counts.orderBy(F.desc("count"), "word").limit(1).select("word")
        return cls(materialize(trigram_best), bigram_best, top_word)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` next word, given the ``first`` and ``second`` columns."""
        joined = join_lookup(df, self.after_two, ["first", "second"], "left")
        joined = join_lookup(joined, self.after_one, "second", "left")
        word = F.coalesce(
            F.greatest("by_two", "by_one")["word"], self.commonest_word.scalar()
        )
        return joined.select(*df.columns, word.alias("predicted"))


def predict_next_word(raw: DataFrame) -> DataFrame:
    """Train on earlier days and evaluate the prediction for each trigram of the latest day."""
    train_df, test_df = hold_out_latest_day(raw)
    patterns = split_words(posts_per_term(test_df, "pattern"), "term")
    predictions = NextWordModel.learn(train_df).predict(patterns)
    correct = F.col("predicted").eqNullSafe(F.col("last")).alias("correct")
    return predictions.select(*PATTERN_WORDS, "cnt", "predicted", correct)


def _scored_word(score: Column, word: Column) -> Column:
    return F.struct(score.alias("score"), word.alias("word"))
