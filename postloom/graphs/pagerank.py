"""Weighted PageRank by power iteration.

Nodes get numeric IDs, and the edges are partitioned once and cached, so an iteration shuffles only
numeric data. Several iterations run as one job. The teleport term is held constant within a job,
which avoids a global aggregation per iteration without changing the solution.

Small groups of accounts that link only to each other converge far more slowly than the rest, but at
a known rate. Once that rate is detected, the scores are extrapolated (Haveliwala et al., 2003).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.execution import cached, union_all
from postloom.graphs.edges import shuffle_partitions_for_edges
from postloom.operators.joins import join_lookup
from postloom.sources.scratch import ScratchTables, materialize

LINKS_PER_TASK = 1_000_000
STEPS_PER_JOB = 6
# Capped because extrapolation slows convergence on cycles whose length doesn't divide STEPS_PER_JOB.
_MAX_EXTRAPOLATIONS = 2


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute PageRank over distinct weighted edges, returning ``node, score, n_in, n_out``.

    Scores sum to 1. Dangling nodes distribute their score across all nodes. Iteration stops when
    the maximum relative score change over a job is at most ``tolerance``. Nodes with more than
    ``links_per_task`` outgoing edges are salted to spread their edges across tasks.
    """
    node_columns = {
        "node": F.monotonically_increasing_id(),
        "parts": F.ceil(F.col("n_out") / links_per_task),
    }
    with ScratchTables() as scratch:
        edges = scratch.store(edges)
        with shuffle_partitions_for_edges(edges):
            nodes = scratch.store(_degrees(edges).withColumns(node_columns))
            scores = _run_power_iteration(edges, nodes, damping, tolerance, scratch)
            scored = nodes.join(scores.hint("shuffle_hash"), "node")
            return materialize(
                scored.select(F.col("name").alias("node"), "score", "n_in", "n_out")
            )


def _run_power_iteration(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float,
    tolerance: float,
    scratch: ScratchTables,
) -> DataFrame:
    """Iterate to convergence and return the ``score`` for each ``node`` ID."""
    scores = scratch.store(nodes.select("node", "parts", F.lit(1.0).alias("score")))
    score = F.col("score")
    sum_exprs = [F.sum(score), F.sum(F.when(F.col("parts") > 0, score))]
    n_nodes, max_parts, total, outflow = scores.agg(
        F.count("*"), F.max("parts"), *sum_exprs
    ).first()
    if not n_nodes:
        return scores.select("node", "score")

    join_keys = ["node", "part"] if max_parts > 1 else ["node"]
    # Twice the worst case, where each iteration reduces the error only by the damping factor.
    max_steps = 2 * math.log(tolerance * (1 - damping) / n_nodes, damping)
    slowest_rate = damping**STEPS_PER_JOB
    prev_delta = math.inf
    n_extrapolations = 0
    start_scores = scores
    with cached(
        _transition_probabilities(edges, nodes).repartition(*join_keys)
    ) as transitions:
        for _ in range(math.ceil(max_steps / STEPS_PER_JOB)):
            # Scores are rescaled so that the teleport term is 1.
            teleport = (total - damping * outflow) / n_nodes
            start_scores = scores = scratch.replace(
                scores,
                _propagate_scores(
                    start_scores, teleport, transitions, join_keys, damping
                ),
            )
            delta_expr = F.max(F.abs(F.col("previous") / score - 1))
            total, outflow, delta = scores.agg(*sum_exprs, delta_expr).first()
            if delta <= tolerance:
                return scores.select("node", (score / total).alias("score"))
            if n_extrapolations < _MAX_EXTRAPOLATIONS and math.isclose(
                delta / prev_delta, slowest_rate, rel_tol=0.02
            ):
                extrapolated = (score - slowest_rate * F.col("previous")) / (
                    1 - slowest_rate
                )
                start_scores, n_extrapolations = (
                    scores.withColumn("score", F.greatest(extrapolated, F.lit(1.0))),
                    n_extrapolations + 1,
                )
                total, outflow = start_scores.agg(*sum_exprs).first()
            prev_delta = delta
    raise RuntimeError(f"the scores did not settle to within {tolerance}")


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = [
        edges.select(F.col("source").alias("name"), F.col("weight").alias("outgoing")),
        edges.select(F.col("target").alias("name"), F.col("weight").alias("incoming")),
    ]
    return (
        union_all(endpoints)
        .groupBy("name")
        .agg(
            F.count("incoming").alias("n_in"),
            F.count("outgoing").alias("n_out"),
            F.sum("outgoing").alias("weight_out"),
        )
    )


def _transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge's transition probability as ``share``.

    Rows also hold the source ``node``, the salt ``part``, the ``target`` and the target's ``parts``.
    """
    sources = nodes.withColumnRenamed("name", "source")
    outgoing = join_lookup(
        edges, sources, "source", rows_per_key="n_out", broadcast=False
    ).select(
        "node",
        F.pmod(F.xxhash64("target"), "parts").alias("part"),
        (F.col("weight") / F.col("weight_out")).alias("share"),
        "target",
    )
    targets = nodes.withColumnsRenamed({"name": "target", "node": "number"})
    indexed = join_lookup(
        outgoing, targets, "target", rows_per_key="n_in", broadcast=False
    )
    return indexed.select(
        "node", "part", "share", F.col("number").alias("target"), "parts"
    )


def _propagate_scores(
    nodes: DataFrame,
    teleport: float,
    transitions: DataFrame,
    join_keys: list[str],
    damping: float,
) -> DataFrame:
    """Run ``STEPS_PER_JOB`` iterations and return each node's new ``score`` and ``previous`` one."""
    nodes = nodes.withColumn("previous", F.col("score") / teleport)
    score = 1 + F.coalesce("received", F.lit(0.0))
    inflow_expr = F.sum(damping * F.col("share") * score).alias("received")
    salts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0))))

    inflow = nodes.select("node", "parts", (F.col("previous") - 1).alias("received"))
    for _ in range(STEPS_PER_JOB):
        sources = inflow.withColumn("part", salts) if "part" in join_keys else inflow
        contribs = transitions.join(
            sources.drop("parts").hint("shuffle_hash"), join_keys, "left"
        )
        inflow = (
            contribs.groupBy("target")
            .agg(F.max("parts"), inflow_expr)
            .toDF(*inflow.columns)
        )
    updated = nodes.join(inflow.drop("parts").hint("shuffle_hash"), "node", "left")
    return updated.withColumn("score", score).drop("received")
