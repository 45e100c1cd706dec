"""Modularity-based community detection using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
contracted into one node, and the process repeats on the coarsened graph. A final refinement lets
individual nodes move again to correct poor early assignments. Unlike plain label propagation,
this prevents a widely mentioned account from collapsing the graph into one community.

Sweeps and levels continue while the modularity gain exceeds a tolerance. There are dozens of them,
so node tables are never broadcast: every version would pass through the driver.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.execution import shuffle_partitions, union_all
from postloom.graphs.edges import (
    symmetrize_edges,
    relabel_endpoints,
    shuffle_partitions_for_edges,
)
from postloom.operators.joins import join_lookup, standing_join
from postloom.sources.scratch import ScratchTables, materialize

# Joins the outgoing edges of each ``node`` to a lookup table on ``target``.
_NeighbourLookup = Callable[[DataFrame], DataFrame]


def find_communities(links: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign each node of a weighted graph to a community, ignoring edge direction.

    ``community`` is the member with the highest weighted degree and ``community_size`` the member
    count. ``inside_share`` is the fraction of the node's edge weight within its community.
    """
    with ScratchTables() as scratch:
        edges = scratch.store(_sum_edge_weights(symmetrize_edges(links)))
        search = _CommunitySearch(
            float(edges.agg(F.sum("weight")).first()[0] or 1), tolerance, scratch
        )
        with shuffle_partitions_for_edges(edges):
            members, _ = search.settle(edges, *search.partition(edges))
            return materialize(_summarize_communities(edges, members))


class _CommunitySearch:
    """Louvain search over materialized tables of ``node``, ``degree`` and community ``name``."""

    def __init__(self, total_weight: float, tolerance: float, scratch: ScratchTables):
        self.total_weight = total_weight
        self.tolerance = tolerance
        self.scratch = scratch
        self._seeds = count()

    def partition(self, edges: DataFrame) -> tuple[DataFrame, float]:
        """Build communities recursively from singletons; return the assignments and modularity."""
        degrees = edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        singletons = self.scratch.store(degrees.withColumn("name", F.col("node")))
        self_loop_weight = F.when(F.col("source") == F.col("target"), F.col("weight"))
        weights = edges.select("source", self_loop_weight, "weight").toDF(
            "name", "inside", "degree"
        )
        initial_modularity = self._modularity(weights)
        members, modularity = self.settle(edges, singletons, initial_modularity)
        if modularity - initial_modularity <= self.tolerance:
            return members, modularity

        coarse_edges = self.scratch.store(
            _sum_edge_weights(relabel_endpoints(edges, members, broadcast=False))
        )
        coarse_members, modularity = self.partition(coarse_edges)
        label_mapping = coarse_members.select(
            F.col("node").alias("name"), F.col("name").alias("merged_name")
        )
        joined = join_lookup(members, label_mapping, "name", broadcast=False)
        relabelled = joined.withColumn("name", F.col("merged_name"))
        members = self.scratch.replace(members, relabelled.drop("merged_name"))
        self.scratch.release(coarse_edges, coarse_members)
        return members, modularity

    def settle(
        self, edges: DataFrame, members: DataFrame, modularity: float
    ) -> tuple[DataFrame, float]:
        """Run local-move sweeps to convergence, discarding any that do not improve modularity."""
        out_edges = edges.withColumnRenamed("source", "node")
        out_edges = join_lookup(
            out_edges, members.select("node", "degree"), "node", broadcast=False
        )
        with standing_join(
            out_edges, "target"
        ) as join_neighbours, ScratchTables() as sweep_scratch:
            best_members = members
            while True:
                # Update half of the nodes at a time to prevent neighbours from oscillating.
                in_first_half = F.xxhash64(F.lit(next(self._seeds)), "node") < 0
                half_updated = sweep_scratch.store(
                    self._move(join_neighbours, best_members, in_first_half)
                )
                updated = sweep_scratch.replace(
                    half_updated,
                    self._move(join_neighbours, half_updated, ~in_first_half),
                )
                gain = (
                    self._modularity(_with_internal_weights(join_neighbours, updated))
                    - modularity
                )
                if gain > 0:
                    if best_members is not members:
                        sweep_scratch.release(best_members)
                    best_members, modularity = updated, modularity + gain
                if gain <= self.tolerance:
                    # The initial assignments are kept until now to recompute lost edge partitions.
                    return self.scratch.replace(members, best_members), modularity

    def _move(
        self, join_neighbours: _NeighbourLookup, members: DataFrame, is_active: Column
    ) -> DataFrame:
        """Assign each active node to the best of its current and neighbouring communities."""
        with_volumes = _with_community_volumes(members)
        num_partitions = shuffle_partitions(members.sparkSession)
        edges = join_neighbours(
            with_volumes.withColumnRenamed("node", "target").drop("degree")
        )
        edges = edges.filter(is_active & (F.col("node") != F.col("target")))
        candidates = (
            union_all(
                [edges, with_volumes.filter(is_active).withColumn("stays", F.lit(True))]
            )
            .fillna({"weight": 0, "stays": False})
            .groupBy("node", "degree", "name", "volume", "lone")
            .agg(F.sum("weight").alias("weight"), F.bool_or("stays").alias("stays"))
        )
        degree = F.col("degree")
        is_current = F.col("stays")
        volume_without_node = F.col("volume") - F.when(is_current, degree).otherwise(0)
        gain = F.col("weight") - degree * (volume_without_node / self.total_weight)
        rank_key = F.struct(gain, is_current, F.xxhash64("name"), "name")
        # Two singletons would just swap communities, so allow the move in only one direction.
        has_own_label = F.bool_or(is_current & (F.col("node") == F.col("name")))
        is_blocked = F.col("lone") & (F.xxhash64("name") > F.xxhash64("node"))
        best_candidate = F.when(
            has_own_label, F.max(F.when(~is_blocked, rank_key))
        ).otherwise(F.max(rank_key))
        reassigned = candidates.groupBy("node", "degree").agg(
            best_candidate["name"].alias("name")
        )
        return reassigned.unionByName(members.filter(~is_active)).coalesce(
            num_partitions
        )

    def _modularity(self, members: DataFrame) -> float:
        """Compute modularity from rows of community ``name``, ``degree`` and ``inside`` weight."""
        internal_share, volume_share = (
            F.sum(column) / self.total_weight for column in ("inside", "degree")
        )
        contributions = members.groupBy("name").agg(
            (F.ifnull(internal_share, F.lit(0)) - volume_share**2).alias("part")
        )
        return round(contributions.agg(F.sum("part")).first()[0] or 0.0, 9)


def _with_community_volumes(members: DataFrame) -> DataFrame:
    """Add each node's community ``volume`` and a ``lone`` flag for self-labelled singletons."""
    # Salt the join key to distribute large communities across tasks.
    salt = F.pmod(F.xxhash64("node"), F.lit(shuffle_partitions(members.sparkSession)))
    salted_members = members.withColumn("part", salt)
    volumes = salted_members.groupBy("name").agg(
        F.sum("degree").alias("volume"),
        F.bool_and(F.col("node") == F.col("name")).alias("lone"),
        F.collect_set("part").alias("part"),
    )
    salted_volumes = volumes.withColumn("part", F.explode("part")).hint("shuffle_hash")
    return salted_members.join(salted_volumes, ["name", "part"]).drop("part")


def _with_internal_weights(
    join_neighbours: _NeighbourLookup, members: DataFrame
) -> DataFrame:
    """Add ``inside``, the intra-community edge weight attributed to each member."""
    edges = join_neighbours(members.select(F.col("node").alias("target"), "name")).drop(
        "degree"
    )
    # Edges are symmetric, so keep one direction and double its weight, except for self-loops.
    combined_weight = F.when(F.col("node") == F.col("target"), 1).otherwise(2) * F.col(
        "weight"
    )
    edges = edges.filter(F.col("node") <= F.col("target")).withColumn(
        "weight", combined_weight
    )
    return (
        union_all([edges, members])
        .groupBy("node", "name")
        .agg(F.sum("weight").alias("inside"), F.max("degree").alias("degree"))
        .filter(F.col("degree").isNotNull())
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _summarize_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    communities = members.groupBy("name").agg(
        F.min(F.struct(-F.col("degree"), "node"))["node"].alias("community"),
        F.count("*").alias("community_size"),
    )
    internal_weight = F.when(
        F.col("source") == F.col("target"), F.col("weight")
    ).otherwise(0)
    shares = (
        relabel_endpoints(
            edges.withColumn("node", F.col("source")), members, broadcast=False
        )
        .groupBy("node", F.col("source").alias("name"))
        .agg((F.sum(internal_weight) / F.sum("weight")).alias("inside_share"))
    )
    enriched = join_lookup(shares, communities, "name", broadcast=False)
    return enriched.select("node", "community", "community_size", "inside_share")
