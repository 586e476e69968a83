"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionmill.operators.partitioning import broadcast_or_salted_join
from mentionmill.sources.scratch import materialize

# Number of edges a task holds in memory at a time; about 80 MB including working arrays.
BATCH_EDGES = 500_000
# Target number of pivots per bucket in the first pass, and its growth factor for each subsequent pass.
FIRST_PIVOTS, PIVOT_GROWTH = 8, 16


def _priority(node_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_column)


def _edge_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    buffer = np.empty((0, 4), np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, np.column_stack(batch.columns)])
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if len(buffer):
        yield buffer


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Contract each component within a batch of edges into a star rooted at its lowest-priority node."""
    for edges in _edge_batches(batches, size):
        _, first_indices, endpoints = np.unique(
            edges[:, 2:], return_index=True, return_inverse=True
        )
        nodes = edges[:, :2].ravel()[first_indices]
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(first_indices))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pa.record_batch({"a": nodes, "b": nodes[parent]})


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b"
    )
    return materialize(canonical_edges.distinct())


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined = broadcast_or_salted_join(
        df, roots.toDF(column, "new_name"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def connected_components(edges: DataFrame, batch_size: int = BATCH_EDGES) -> DataFrame:
    """Map each ``node`` in the (a, b) edges to a ``root``, the representative of its connected component.

    Each pass merges a node into the lowest-hash node it is connected to within a batch of edges. This
    removes at least a constant fraction of the nodes, regardless of graph diameter or node degree.
    Passes repeat until no edges remain.
    """
    edges, merge_history = _distinct_edges(edges), []
    while edge_count := edges.count():
        seed = len(merge_history)
        hashed_edges = edges.coalesce(ceil(edge_count / batch_size)).select(
            "*", _priority("a", seed), _priority("b", seed)
        )
        stars = materialize(
            hashed_edges.mapInArrow(
                partial(_contract_to_stars, size=batch_size), "a bigint, b bigint"
            )
        )
        merges = materialize(
            stars.groupBy("a")
            .agg(F.min_by("b", _priority("b", seed)))
            .toDF("node", "root")
        )
        merge_history.append(merges)
        edges = _distinct_edges(
            _replace_with_roots(_replace_with_roots(stars, "a", merges), "b", merges)
        )
    roots = merge_history.pop() if merge_history else edges.toDF("node", "root")
    for merges in reversed(merge_history):
        roots = materialize(_replace_with_roots(merges, "root", roots))
    return roots


def with_root(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's connected component; a row without edges is its own root."""
    roots = connected_components(edges).withColumnRenamed("node", id_column)
    return broadcast_or_salted_join(df, roots, id_column, "left").withColumn(
        "root", F.coalesce("root", id_column)
    )


def _with_pivots(members: DataFrame, num_pivots: int, seed: int) -> DataFrame:
    """Return the members of buckets that span multiple components, with an ``is_pivot`` flag.

    About ``num_pivots`` pivots are sampled per bucket, from outside its largest component.
    """
    unresolved_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(root, (count, root)) AS largest"),
            F.expr("sum(count) - max(count) AS outsiders"),
        )
        .filter("outsiders > 0")
    )
    uniform_hash = F.pmod(_priority("node", seed), F.lit(2**52)) / 2**52
    is_pivot = (F.col("root") != F.col("largest")) & (
        uniform_hash * F.col("outsiders") < num_pivots
    )
    unresolved_members = broadcast_or_salted_join(
        members, materialize(unresolved_buckets), "bucket"
    )
    return materialize(
        unresolved_members.select("bucket", "node", "root", is_pivot.alias("is_pivot"))
    )


def find_verified_edges(
    members: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return enough (a, b) edges to connect every pair of nodes that shares a bucket and passes ``verify``.

    ``members`` has distinct (bucket, node) rows, and ``verify`` filters a DataFrame of pairs ``a`` < ``b``.
    Each pass compares a few pivots per bucket with the members not yet connected to them, then removes
    the pivots. A bucket of near-duplicates is therefore resolved in one pass, with a few comparisons per member.
    """
    members = materialize(members.select("bucket", "node")).withColumn(
        "root", F.col("node")
    )
    verified_edges = [members.selectExpr("node AS a", "node AS b").limit(0)]
    for iteration in count():
        members = _with_pivots(
            members, FIRST_PIVOTS * PIVOT_GROWTH**iteration, seed=iteration
        )
        if members.isEmpty():
            return reduce(DataFrame.unionByName, verified_edges)
        pivots = members.filter("is_pivot").selectExpr(
            "bucket", "node AS a", "root AS pivot_root"
        )
        candidate_pairs = (
            broadcast_or_salted_join(members, pivots, "bucket")
            .filter("root != pivot_root")
            .selectExpr("a", "node AS b")
        )
        verified_edges.append(
            materialize(verify(_distinct_edges(candidate_pairs)).select("a", "b"))
        )
        remaining_members = members.filter("NOT is_pivot").select("bucket", "node")
        members = materialize(
            with_root(
                remaining_members, "node", reduce(DataFrame.unionByName, verified_edges)
            )
        )
