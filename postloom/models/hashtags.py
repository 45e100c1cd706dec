"""Hashtag suggestions based on the words in a post."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.models.splits import split_train_test
from postloom.operators.joins import join_lookup
from postloom.operators.posts import top_tags, distinct_tags, distinct_words, post_texts
from postloom.schemas import POST_KEY
from postloom.sources.scratch import materialize

# Additive smoothing for the observed and expected word-tag co-occurrence counts, so that rare
# words carry little weight.
_SMOOTHING = 0.5

# Words in a post are correlated, so discount each weight to avoid double-counting evidence.
_DISCOUNT = 0.5


@dataclass(frozen=True)
class HashtagModel:
    """A naive Bayes model over the most frequent tags.

    Attributes:
        shares: The prior of each candidate tag: its relative frequency among the candidates.
        evidence: Per ``word``, an array of ``weights`` in the order of ``shares``: the log of the
            word's lift for each tag.
    """

    shares: dict[str, float]
    evidence: DataFrame

    @classmethod
    def learn(cls, raw: DataFrame, n_candidates: int = 50) -> Self:
        tag_counts = top_tags(raw, n_candidates)
        priors = {
            tag: count / sum(tag_counts.values()) for tag, count in tag_counts.items()
        }
        cooccurrences = (
            post_texts(raw.filter(F.col("hash").isNotNull()), "hash")
            .select("text", F.explode(distinct_tags()).alias("tag"))
            .filter(F.col("tag").isin(list(priors)))
            .select("tag", F.explode(distinct_words()).alias("word"))
            .groupBy("word", "tag")
            .count()
            .groupBy("word")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("tag", "count"))).alias(
                    "met"
                ),
                F.sum("count").alias("uses"),
            )
        )
        tags = F.lit(list(priors)).cast("array<string>")
        weights = F.zip_with(
            tags, F.lit(list(priors.values())).cast("array<double>"), _evidence_weight
        )
        return cls(
            priors, materialize(cooccurrences.select("word", weights.alias("weights")))
        )

    def suggest(self, texts: DataFrame, n: int = 3) -> DataFrame:
        """Return the top ``n`` tags, with rank and score, for each post's cleaned ``text``.

        Posts without words are dropped. The other columns identify the post and are passed through.
        Scores are summed and ranked in one array per post, which avoids a row per candidate tag.
        """
        key_columns = [name for name in texts.columns if name != "text"]
        words = texts.select(*key_columns, F.explode(distinct_words()).alias("word"))
        sums = [
            F.expr(f"coalesce(sum(weights[{i}]), 0)") for i in range(len(self.shares))
        ]
        weighted = join_lookup(words, self.evidence, "word", "left")
        totals = weighted.groupBy(key_columns).agg(
            F.array(*sums).cast("array<double>").alias("sums")
        )
        tags = F.lit(list(self.shares)).cast("array<string>")
        log_priors = F.lit([math.log(prior) for prior in self.shares.values()]).cast(
            "array<double>"
        )
        scored = F.transform(
            "sums",
            lambda total, i: F.struct(
                (log_priors[i] + total).alias("score"), tags[i].alias("tag")
            ),
        )
        top_n = F.posexplode(F.slice(F.sort_array(scored, asc=False), 1, n)).alias(
            "place", "choice"
        )
        return totals.select(*key_columns, top_n).select(
            *key_columns,
            (F.col("place") + 1).alias("rank"),
            "choice.tag",
            "choice.score",
        )


def suggest_hashtags(raw: DataFrame, n: int = 3) -> DataFrame:
    """Train on 75% of the posts, suggest tags for the rest and flag correct ones as ``hit``."""
    training, held_out = split_train_test(raw)
    suggestions = HashtagModel.learn(training).suggest(post_texts(held_out, "hash"), n)
    is_hit = F.coalesce(F.array_contains(distinct_tags(), F.col("tag")), F.lit(False))
    return suggestions.select(*POST_KEY, "rank", "tag", "score", is_hit.alias("hit"))


def _evidence_weight(tag: Column, share: Column) -> Column:
    observed = F.coalesce(F.col("met")[tag], F.lit(0))
    expected = F.col("uses") * share
    return (_DISCOUNT * F.log((observed + _SMOOTHING) / (expected + _SMOOTHING))).cast(
        "float"
    )
