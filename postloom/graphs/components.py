"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the minimum-hash node among itself and its neighbours.
This never splits or merges components and shrinks any graph by a constant factor, so even a
long chain converges in a number of iterations that is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.graphs.edges import symmetrize_edges, relabel_endpoints
from postloom.operators.joins import join_lookup
from postloom.sources.scratch import ScratchTables, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between ``source`` and ``target``.

    The label is the minimum node ID in the component. An isolated node is its own component.
    """
    labelled = nodes.select("node").join(linked_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def linked_components(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, but omit isolated nodes and materialize the result."""
    with ScratchTables() as scratch:
        edges = scratch.store(symmetrize_edges(edges.select("source", "target")))
        mappings: list[DataFrame] = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                scratch.store(_min_neighbour_labels(edges, seed=len(mappings)))
            )
            contracted = relabel_endpoints(edges, mappings[-1]).filter(
                F.col("source") != F.col("target")
            )
            edges = scratch.replace(edges, contracted.distinct())

        # Compose backwards from the last (smallest) mapping to join the full node set only once.
        labels, *remaining_mappings = mappings
        if remaining_mappings:
            composed = remaining_mappings.pop()
            while remaining_mappings:
                composed = scratch.replace(
                    composed,
                    _compose_label_mappings(remaining_mappings.pop(), composed),
                )
            min_labels = composed.groupBy(F.col("name").alias("node")).agg(
                F.min(composed["node"]).alias("name")
            )
            labels = _compose_label_mappings(
                labels,
                scratch.store(
                    _compose_label_mappings(composed, scratch.store(min_labels))
                ),
            )
        return materialize(labels.withColumnRenamed("name", "component"))


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration orders by node ID instead of hash, so each component's minimum node is
    # retained, and a component whose nodes are all adjacent to it converges in one iteration.
    sort_keys = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint if seed else F.lit(0)),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    ]
    min_label = F.min(F.least(*sort_keys))["node"]
    return edges.groupBy(F.col("source").alias("node")).agg(min_label.alias("name"))


def _compose_label_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    lookup = second.select(
        F.col("node").alias("name"), F.col("name").alias("later_name")
    )
    joined = join_lookup(first, lookup, "name", "left")
    return joined.select("node", F.coalesce("later_name", "name").alias("name"))
