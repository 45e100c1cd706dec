"""Shared classifier utilities: sampling training data and converting margins to probabilities."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import limit_arrow_batch_size


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, inputs: dict[str, Column], max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id``, ``label`` and the named ``inputs``.

    Sampling by id hash is deterministic, and only the sampled documents' text is shuffled. Labels
    other than 0 and 1, and labels for unknown or null ids, are ignored. Examples are deduplicated
    by id and then by input, with conflicting labels resolved to 1.
    """
    limit_arrow_batch_size(docs.sparkSession)
    label = F.col("label").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    input_struct = F.struct(*[column.alias(name) for name, column in inputs.items()])
    joined = docs.select("doc_id", input_struct.alias("inputs")).join(
        F.broadcast(sample), "doc_id"
    )
    unique_docs = joined.groupBy("doc_id", "label").agg(F.min("inputs").alias("inputs"))
    examples = unique_docs.groupBy("inputs").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    return examples.select("doc_id", "label", "inputs.*")


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
