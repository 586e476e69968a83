"""Entity community detection using a synchronous variant of the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.analytics.blocks import both_ways
from mentionmill.analytics.co_occurrence import repeated_pairs
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    estimate_partition_count,
    prepare_for_skew_join,
)
from mentionmill.sources.scratch import materialize, materialize_with_metric

# Local move passes and graph coarsening each continue while the modularity gain exceeds this threshold.
TOLERANCE = 1e-3
# Percentage of nodes, selected by hash, that may move in a pass. Moving all at once would make neighbours oscillate.
NODE_MOVE_PERCENT = 75


@dataclass(frozen=True)
class Communities:
    """Community assignments (one row per entity) and their weighted modularity."""

    members: DataFrame
    modularity: float


def _run_local_move_pass(
    edges: DataFrame,
    nodes: DataFrame,
    total_weight: float,
    seed: int,
    num_partitions: int,
) -> tuple[DataFrame, float]:
    """Move each eligible node to the neighbouring community with the largest positive modularity gain, if any.

    Returns the updated nodes and the modularity before the moves. ``edges`` should already be partitioned by ``b``
    into ``num_partitions`` partitions, so that it is shuffled only once.
    """
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    nodes_with_volume = materialize(
        nodes.join(prepare_for_skew_join(volumes), "community")
    )
    partitioned_nodes = nodes_with_volume.repartition(num_partitions, "node")
    dst_nodes = partitioned_nodes.selectExpr("node AS b", "community", "volume").hint(
        "shuffle_hash"
    )
    community_edges = edges.join(dst_nodes, "b").selectExpr(
        "a AS node", "community", "volume", "weight", "a = b AS is_loop"
    )
    candidate_moves = (
        community_edges.unionByName(
            nodes_with_volume.selectExpr(
                "node", "community", "volume", "0 AS weight", "false AS is_loop"
            )
        )
        .repartition(num_partitions, "node")
        .groupBy("node", "community", "volume")
        .agg(
            F.expr("sum(if(is_loop, 0, weight)) AS pull"),
            F.sum("weight").alias("weight"),
        )
        .join(
            partitioned_nodes.selectExpr("node", "degree", "community AS current").hint(
                "shuffle_hash"
            ),
            "node",
        )
    )
    is_current = F.col("community") == F.col("current")
    can_move = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(100)) < NODE_MOVE_PERCENT
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("pull") - F.col("degree") * (volume_without_node / total_weight)
    best_community = F.max(F.struct(gain, is_current, "community"))["community"]
    current_aggs = (
        F.max(F.when(is_current, F.col(column))).alias(f"own_{column}")
        for column in ("weight", "volume")
    )
    # Sum integers so that the result does not depend on aggregation order.
    updated_nodes, (internal_weight, squared_volume_sum) = materialize_with_metric(
        candidate_moves.filter(is_current | can_move)
        .groupBy("node", "degree")
        .agg(best_community.alias("community"), *current_aggs),
        F.expr(
            "array(double(sum(own_weight)), double(sum(cast(degree AS decimal(19)) * own_volume)))"
        ),
    )
    return (
        updated_nodes.select(*nodes.columns),
        (internal_weight or 0) / total_weight
        - (squared_volume_sum or 0) / total_weight**2,
    )


def _coarsen(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collapse each community into a single node. Intra-community weight becomes a self-loop."""
    for endpoint in ("a", "b"):
        assignments = nodes.select(F.col("node").alias(endpoint), "community")
        edges = (
            edges.join(assignments, endpoint)
            .drop(endpoint)
            .withColumnRenamed("community", endpoint)
        )
    return edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _modularity(coarse_edges: DataFrame, total_weight: float) -> float:
    internal_fraction = F.sum(F.expr("if(a = b, weight, 0)")) / total_weight
    terms = coarse_edges.groupBy("a").agg(
        (internal_fraction - (F.sum("weight") / total_weight) ** 2).alias("term")
    )
    return terms.agg(F.sum("term")).first()[0] or 0.0


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return materialize(degrees.withColumn("community", F.col("node")))


def _optimize_modularity(
    edges: DataFrame,
    modularity: float,
    total_weight: float,
    tolerance: float,
    seeds: Iterator[int],
) -> tuple[DataFrame, float]:
    """Run local move passes from singleton communities until convergence, and return the nodes and modularity."""
    nodes = _init_singleton_communities(edges)
    num_partitions = estimate_partition_count(edges, edges.count())
    seed = next(seeds)
    cached_edges = (
        edges.repartition(num_partitions, "b").sortWithinPartitions("b").persist()
    )
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        cached_edges.count()
        candidate_nodes, _ = _run_local_move_pass(
            cached_edges, nodes, total_weight, seed, num_partitions
        )
        while True:
            # Each pass reports the modularity reached by the previous one, so the final pass's moves are discarded.
            next_nodes, candidate_modularity = _run_local_move_pass(
                cached_edges, candidate_nodes, total_weight, seed + 1, num_partitions
            )
            gain = candidate_modularity - modularity
            if gain > 0:
                nodes, modularity = candidate_nodes, candidate_modularity
            if gain <= tolerance:
                return nodes, modularity
            candidate_nodes, seed = next_nodes, next(seeds)
    finally:
        cached_edges.unpersist()


def find_communities(links: DataFrame, tolerance: float = TOLERANCE) -> Communities:
    """Cluster the entities that share at least two news items with another entity. The result is deterministic."""
    edges = both_ways(
        materialize(repeated_pairs(links).withColumnRenamed("shared_news", "weight"))
    )
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    seeds = count()
    members = _init_singleton_communities(edges).toDF(
        "entity_id", "total_weight", "node"
    )
    previous_modularity = -1.0
    modularity = _modularity(edges, total_weight)
    while modularity - previous_modularity > tolerance:
        previous_modularity = modularity
        nodes, modularity = _optimize_modularity(
            edges, modularity, total_weight, tolerance, seeds
        )
        members = broadcast_or_salted_join(members, nodes, "node").selectExpr(
            "entity_id", "total_weight", "community AS node"
        )
        edges = materialize(_coarsen(edges, nodes))

    community_sizes = members.groupBy("node").agg(
        F.min("entity_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return Communities(
        broadcast_or_salted_join(members, materialize(community_sizes), "node").drop(
            "node"
        ),
        modularity,
    )
