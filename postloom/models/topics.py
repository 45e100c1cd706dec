"""Topic modelling for posts.

Posts are too short to mix topics, so each is assigned a single topic by a mixture of multinomials
(Nigam et al., 2000), fitted by expectation maximisation (EM). All words are hashed into a fixed
number of features. In each iteration, tasks compute topic posteriors for their own partitions and
Spark sums the expected counts. The vocabulary is never collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.operators.ordering import top_per_group
from postloom.operators.posts import distinct_words, post_texts
from postloom.schemas import DAY
from postloom.sources.scratch import ScratchTables, materialize

N_FEATURES = 1 << 16

_SMOOTHING = 0.05
_MIN_INFORMATIVE_POSTS = 3
_MAX_INFORMATIVE_SHARE = 0.05

# Maps the features of a batch of posts to each post's topic posteriors and the batch's
# log likelihood.
_WeightFunction = Callable[[pa.ListArray], tuple[np.ndarray, float]]


@dataclass(frozen=True)
class TopicModel:
    """A multinomial mixture with per-feature ``weights`` and a topic-by-feature ``counts`` matrix."""

    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def learn(
        cls,
        posts: DataFrame,
        n_topics: int,
        n_features: int,
        tolerance: float,
        seed: int = 0,
    ) -> Self:
        """Fit the model to posts with a ``features`` array column.

        Training stops when the gain in log likelihood per word is at most ``tolerance`` and no longer
        increasing. Early iterations also have small gains, because the initial topics are similar.
        """
        weights, total_weight = _feature_weights(posts, n_features)
        model = cls(
            weights, np.random.default_rng(seed).gamma(5.0, size=(n_topics, n_features))
        )
        log_likelihoods: list[float] = []
        while total_weight:
            counts, log_likelihood = model._expected_counts(posts.select("features"))
            model = cls(weights, counts)
            log_likelihoods.append(log_likelihood / total_weight)
            gains = np.diff(log_likelihoods[1:])
            if len(gains) > 1 and gains[-1] <= min(tolerance, max(gains[-2], 0)):
                break
        topics_by_size = np.argsort(-model.counts.sum(axis=1).round(6), kind="stable")
        return cls(weights, model.counts[topics_by_size])

    def topic_of(self, features_col: str) -> Column:
        """Return the most likely topic (1-based) for each feature array."""
        compute_posteriors = self._weigher()

        @F.arrow_udf("int")
        def predict_topic(feature_lists: pa.Array) -> pa.Array:
            return pa.array(
                compute_posteriors(feature_lists)[0].argmax(axis=1) + 1, pa.int32()
            )

        return predict_topic(features_col)

    def _weigher(self) -> _WeightFunction:
        topic_sizes = self.counts.sum(axis=1) + _SMOOTHING * (1 + self.weights.sum())
        log_probs = np.log((self.counts + _SMOOTHING) / topic_sizes[:, None])
        weighted_log_probs = (log_probs * self.weights).astype(np.float32)
        log_priors = np.log(topic_sizes / topic_sizes.sum())

        def compute_posteriors(feature_lists: pa.ListArray) -> tuple[np.ndarray, float]:
            features = feature_lists.flatten().to_numpy()
            post_idx = pc.list_parent_indices(feature_lists).to_numpy()
            sums = [
                np.bincount(post_idx, topic[features], len(feature_lists))
                for topic in weighted_log_probs
            ]
            log_joint = np.column_stack(sums) + log_priors
            log_marginals = np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
            return np.exp(log_joint - log_marginals), log_marginals.sum()

        return compute_posteriors

    def _expected_counts(self, posts: DataFrame) -> tuple[np.ndarray, float]:
        """Run the E-step, returning the expected topic-feature counts and the log likelihood."""
        compute_posteriors, (n_topics, n_features) = self._weigher(), self.counts.shape
        topic_cols = [f"topic_{i}" for i in range(n_topics)]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Accumulate the log likelihood alongside the counts, as one extra feature.
            sums = np.zeros((n_topics, n_features + 1))
            for batch in batches:
                feature_lists = batch["features"]
                (
                    features,
                    post_idx,
                ) = feature_lists.flatten().to_numpy(), pc.list_parent_indices(
                    feature_lists
                )
                posteriors, log_likelihood = compute_posteriors(feature_lists)
                sums += [
                    np.bincount(features, probs[post_idx], n_features + 1)
                    for probs in posteriors.T
                ]
                sums[0, -1] += log_likelihood
            nonzero_idx = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                [nonzero_idx, *sums[:, nonzero_idx]], names=["feature", *topic_cols]
            )

        schema = ", ".join(["feature long", *[f"{name} double" for name in topic_cols]])
        totals = (
            posts.mapInArrow(aggregate_partition, schema)
            .groupBy("feature")
            .sum(*topic_cols)
            .toArrow()
        )
        sums = np.zeros((n_topics, n_features + 1))
        sums[:, totals["feature"].to_numpy()] = [
            column.to_numpy() for column in totals.columns[1:]
        ]
        return sums[:, :-1] * self.weights, sums[0, -1]


def post_topics(
    raw: DataFrame,
    n_topics: int = 20,
    n_words: int = 10,
    tolerance: float = 0.003,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Return ``top_words``, the post count and the share of non-empty posts per topic and day."""
    features = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(n_features))
    )
    with ScratchTables() as scratch:
        texts = post_texts(raw).select(DAY, distinct_words().alias("words"))
        posts = scratch.store(texts.withColumn("features", features)).filter(
            F.size("features") > 0
        )
        model = TopicModel.learn(posts, n_topics, n_features, tolerance)
        posts = materialize(
            posts.select(DAY, "words", model.topic_of("features").alias("topic"))
        )

    daily_counts = posts.groupBy("topic", DAY).agg(F.count("*").alias("n_posts"))
    share = (F.col("n_posts") / F.sum("n_posts").over(Window.partitionBy(DAY))).alias(
        "share"
    )
    labelled = daily_counts.join(_top_words_per_topic(posts, n_words), "topic")
    return labelled.select("topic", "top_words", DAY, "n_posts", share)


def _feature_weights(posts: DataFrame, n_features: int) -> tuple[np.ndarray, float]:
    """Return a weight between 0 and 1 for each feature, and the total weight over all posts.

    Weights decay smoothly for words that are too rare to link posts or too common to separate them.
    """
    feature_counts = (
        posts.select(F.explode("features").alias("feature")).groupBy("feature").count()
    )
    features, counts = feature_counts.toArrow().columns
    freq = np.bincount(features.to_numpy(), counts.to_numpy(), n_features)
    upper_cutoff = max(_MAX_INFORMATIVE_SHARE * posts.count(), _MIN_INFORMATIVE_POSTS)
    weights = (
        freq**4
        / (freq**4 + _MIN_INFORMATIVE_POSTS**4)
        / (1 + (freq / upper_cutoff) ** 4)
    )
    return weights, float(weights @ freq)


def _top_words_per_topic(posts: DataFrame, n: int) -> DataFrame:
    """Return each topic's ``n`` most distinctive words, by in-topic post count times log lift."""
    topic_sizes = posts.groupBy("topic").agg(F.count("*").alias("size"))
    word_counts = (
        posts.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    # The window partitions and the broadcast table are small: at most one row per topic.
    topic_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    lift = topic_share * posts.count() / F.col("size")
    score = F.col("count") * F.log(lift)
    scored = word_counts.join(F.broadcast(topic_sizes), "topic").withColumn(
        "score", score
    )
    ranked = top_per_group(
        scored, ["topic"], [F.desc("score"), F.desc("count"), "word"], n
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return ranked.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )
