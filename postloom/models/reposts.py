"""Repost prediction with logistic regression."""

from dataclasses import dataclass
from math import log
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.execution import cached
from postloom.functions import tokens
from postloom.models.splits import hold_out_latest_day
from postloom.operators.posts import distinct_posts
from postloom.schemas import POST_KEY

_INPUT_COLUMNS = ["followers", "friends", "place", "hash", "mess"]

# Log odds are clipped so that probabilities never reach 0 or 1.
_MAX_LOG_ODDS = 12.0


def post_features() -> dict[str, Column]:
    """Return the feature expressions by name. None uses the post's id or repost count."""
    text = F.col("mess")
    log_followers = F.log1p(F.greatest("followers", F.lit(0)))
    log_friends = F.log1p(F.greatest("friends", F.lit(0)))
    n_tags = F.array_size(tokens.hashtags(F.col("hash")))
    features = {
        "followers": log_followers,
        "followers_unknown": F.coalesce("followers", F.lit(-1)) < 0,
        "friends": log_friends,
        "friends_unknown": F.coalesce("friends", F.lit(-1)) < 0,
        "follows_hardly_anyone": F.col("friends").between(0, 5),
        "has_tags": n_tags > 0,
        "n_tags": F.log1p(n_tags),
        "is_repost": text.startswith("RT @"),
        "is_reply": text.startswith("@"),
        "has_link": text.contains("://"),
        "asks": text.contains("?"),
        "length": F.log1p(F.length(text)),
        "has_place": F.col("place").isNotNull(),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


@dataclass(frozen=True)
class RepostModel:
    """A logistic regression model with an ``intercept`` and ``weights`` for :func:`post_features`."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def learn(cls, raw: DataFrame, max_iterations: int = 20) -> Self | None:
        """Fit the model to posts with a repost count, or return ``None`` if there are none."""
        features = post_features()
        train_df = distinct_posts(
            raw.dropna(subset=["rtcnt"]), "rtcnt", *_INPUT_COLUMNS
        ).select(
            (F.col("rtcnt") > 0).cast("double").alias("label"),
            F.array(*features.values()).alias("features"),
        )
        with cached(train_df):
            n_posts, n_reposted = train_df.agg(F.count("*"), F.sum("label")).first()
            if not n_posts:
                return None
            if n_reposted in (0, n_posts):
                return cls(log((n_reposted + 1) / (n_posts - n_reposted + 1)), {})
            # Regularisation has the weight of one post, so it matters only when data is scarce.
            estimator = LogisticRegression(
                maxIter=max_iterations, regParam=1 / n_posts, tol=1e-4
            )
            model = estimator.fit(
                train_df.withColumn("features", array_to_vector("features"))
            )
        return cls(
            model.intercept,
            dict(zip(features, map(float, model.coefficients), strict=True)),
        )

    def probability(self) -> Column:
        """Return an expression for the repost probability of a raw row."""
        features = post_features()
        terms = [weight * features[name] for name, weight in self.weights.items()]
        log_odds = sum(terms, F.lit(self.intercept))
        limit = F.lit(_MAX_LOG_ODDS)
        return 1 / (1 + F.exp(-F.least(F.greatest(log_odds, -limit), limit)))


def predict_reposts(raw: DataFrame) -> DataFrame:
    """Train on earlier days and predict a repost ``probability`` for each post of the latest day."""
    train_df, test_df = hold_out_latest_day(raw)
    model = RepostModel.learn(train_df)
    probability = model.probability() if model else F.lit(None).cast("double")
    return distinct_posts(test_df, "rtcnt", *_INPUT_COLUMNS).select(
        *POST_KEY,
        (F.col("rtcnt") > 0).alias("reposted"),
        probability.alias("probability")
    )
