"""Word embeddings from co-occurrence statistics.

Each word is represented by its positive pointwise mutual information (PPMI) with its context words
(Levy and Goldberg, 2014). Signed feature hashing maps these to fixed-length rows, preserving inner
products in expectation (Weinberger et al., 2009). The rows are then projected onto their top
singular vectors, which are computed from a Gram matrix aggregated in Spark. Nothing that grows with
the number of posts or the vocabulary is collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.execution import spread
from postloom.models.neighbours import nearest_neighbours
from postloom.operators.joins import join_lookup
from postloom.operators.text import explode_words
from postloom.sources.scratch import ScratchTables, materialize

_ROWS_PER_BATCH = 2_048


def word_vectors(
    sentences: DataFrame,
    dimensions: int = 32,
    window: int = 5,
    min_count: int = 5,
    n_features: int = 1_024,
) -> DataFrame:
    """Materialize a unit ``vector`` for each ``word`` with context and at least ``min_count`` uses.

    Sentences are deduplicated first so that frequently repeated text does not dominate.
    """
    with ScratchTables() as scratch:
        sentences = spread(scratch.store(sentences.select("mess").distinct()))
        word_counts = explode_words(sentences).groupBy("word").count()
        vocabulary = scratch.store(
            word_counts.filter(F.col("count") >= min_count).select("word")
        )
        weights = _cooccurrence_weights(sentences, window, scratch)
        weights = join_lookup(weights, vocabulary, "word", "left_semi")
        features = scratch.store(_hash_context_features(weights, n_features))
        unpack = _make_unpacker(n_features)
        basis = _top_singular_vectors(features, unpack, n_features, dimensions)

        @F.arrow_udf("array<float>")
        def project(contexts: pa.Array) -> pa.Array:
            vectors = np.concatenate([chunk @ basis for chunk in unpack(contexts)])
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
            return pa.array(list(vectors), pa.list_(pa.float32()))

        return materialize(features.select("word", project("company").alias("vector")))


def similar_words(sentences: DataFrame, n: int = 5) -> DataFrame:
    """Return each word's ``n`` nearest neighbours by cosine similarity."""
    return nearest_neighbours(word_vectors(sentences), n)


def _cooccurrence_weights(
    sentences: DataFrame, window: int, scratch: ScratchTables
) -> DataFrame:
    """Return the discounted PPMI ``weight`` of each ``word`` and its context word ``near``."""
    position = F.col("position")
    offsets = F.lit([offset for offset in range(-window, window + 1) if offset])
    occurrences = sentences.select(F.split("mess", " ").alias("words")).select(
        "words", F.posexplode("words").alias("position", "word")
    )
    cooccurrences = occurrences.withColumn("offset", F.explode(offsets)).select(
        "word", F.get("words", position + F.col("offset")).alias("near")
    )
    pairs = scratch.store(cooccurrences.dropna().groupBy("word", "near").count())
    # Co-occurrence is symmetric, so the same marginal totals apply to both sides.
    totals = pairs.groupBy("word").agg(
        F.sum("count").alias("total"), F.count("*").alias("pairs")
    )
    totals = scratch.store(totals)
    grand_total = totals.agg(F.sum("total")).first()[0]
    for side in ("word", "near"):
        side_totals = totals.toDF(side, f"of_{side}", "pairs")
        pairs = join_lookup(pairs, side_totals, side, rows_per_key="pairs").drop(
            "pairs"
        )

    pmi = F.log((F.col("count") / F.col("of_word")) / (F.col("of_near") / grand_total))
    # Discount rare context words, whose high PMI is mostly noise.
    discount = F.col("of_near") / (F.col("of_near") + 40 * window)
    return pairs.select(
        "word", "near", (F.greatest(pmi, F.lit(0)) * discount).alias("weight")
    )


def _hash_context_features(weights: DataFrame, n_features: int) -> DataFrame:
    """Hash each word's context into ``company``, a sparse vector of at most ``n_features`` entries."""
    digest = F.xxhash64("near")
    buckets = weights.groupBy("word", F.pmod(digest, F.lit(n_features)).alias("cell"))
    values = buckets.agg(F.sum(F.signum(digest) * F.col("weight")).alias("value"))
    return values.groupBy("word").agg(
        F.collect_list(F.struct("cell", "value")).alias("company")
    )


def _make_unpacker(n_features: int) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    def unpack(contexts: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(contexts), _ROWS_PER_BATCH):
            chunk = contexts[start : start + _ROWS_PER_BATCH]
            indices, values = chunk.flatten().flatten()
            dense = np.zeros((len(chunk), n_features))
            dense[pc.list_parent_indices(chunk), indices] = values
            yield dense

    return unpack


def _top_singular_vectors(
    features: DataFrame,
    unpack: Callable[[pa.Array], Iterator[np.ndarray]],
    n_features: int,
    dimensions: int,
) -> np.ndarray:
    """Return the top right singular vectors of the word-context matrix, as columns."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = (
            chunk.T @ chunk for batch in batches for chunk in unpack(batch["company"])
        )
        lower_triangle = np.tril(
            sum(products, np.zeros((n_features, n_features)))
        ).ravel()
        indices = np.flatnonzero(lower_triangle)
        yield pa.record_batch({"place": indices, "value": lower_triangle[indices]})

    gram = (
        features.mapInArrow(compute_partial_gram, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in gram.toArrow().columns)
    _, eigenvectors = np.linalg.eigh(
        np.bincount(indices, values, n_features**2).reshape(n_features, -1)
    )
    return np.ascontiguousarray(eigenvectors[:, ::-1][:, :dimensions])
