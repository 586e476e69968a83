"""Exact nearest-neighbour search by inner product, implemented as a join of query blocks with corpus blocks.

Within each block pair, vectors are quantised to int8 and multiplied in tiles. The quantisation error of each
product is bounded, so a pair is pruned only if it provably cannot be in the top k. The few remaining
candidates are rescored in double precision, and per-block results are merged with heaps. Recall is therefore 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.llm.batches import lengths_to_offsets, positions_in_runs
from mentionmill.operators.partitioning import get_partition_count
from mentionmill.sources.scratch import materialize

NEIGHBOURS = 20
# Approximate number of vector components per block (16 MB in double precision).
BLOCK_COMPONENTS = 2_000_000
# Maximum number of products, or components of candidate pairs, held in memory at once.
TILE_CELLS = 500_000
RESULTS_PER_BATCH = 50_000
INT8_MAX = 127

CANDIDATES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


class QuantisedVectors:
    """Int8-quantised vectors with per-vector scales, and the norms (in scaled units) that bound the error."""

    def __init__(self, vectors: np.ndarray):
        dimension = vectors.shape[1]
        self.scales = np.maximum(
            np.abs(vectors).max(axis=1) / INT8_MAX, np.finfo(float).tiny
        )
        scaled = vectors / self.scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        self.lengths = np.maximum(
            np.linalg.norm(scaled, axis=1), np.linalg.norm(codes, axis=1)
        )
        # The epsilon term covers floating-point error in the bounds themselves.
        self.errors = np.linalg.norm(scaled - codes, axis=1) + 1e-9 * self.lengths
        # NumPy matmul is much faster on floats than integers, and is exact as long as sums fit in the mantissa.
        self.codes = codes.astype(
            np.float32 if dimension * INT8_MAX**2 < 2**24 else np.float64
        )

    def product_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each inner product, using the Cauchy-Schwarz inequality."""
        products = self.codes @ other.codes.T
        scales = np.outer(self.scales, other.scales)
        max_error = np.column_stack([self.lengths, self.errors]) @ np.vstack(
            [other.errors, other.lengths]
        )
        return (products - max_error) * scales, (products + max_error) * scales


def _block_to_arrays(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("id").combine_chunks()
    return block["id"].to_numpy(), block["vector"].chunk(0).flatten().to_numpy().astype(
        float
    ).reshape(len(block), -1)


def _limit_duplicate_vectors(vectors: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the first ``count`` occurrences of each vector. Later duplicates always rank below them."""
    _, group_ids, group_sizes = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    return np.sort(
        np.argsort(group_ids, kind="stable")[positions_in_runs(group_sizes) < count]
    )


def _exact_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, so identical vectors score the same in every block."""
    chunks = np.array_split(
        np.arange(len(rows)), 1 + len(rows) * left.shape[1] // TILE_CELLS
    )
    return np.concatenate(
        [
            (left[rows[chunk]] * right[columns[chunk]]).cumsum(axis=1)[:, -1].copy()
            for chunk in chunks
        ]
    )


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Find each query's k nearest neighbours within one corpus block."""
    if not len(queries) or not len(corpus):
        return CANDIDATES_SCHEMA.empty_table()
    (all_query_ids, all_queries), (ids, vectors) = _block_to_arrays(
        queries
    ), _block_to_arrays(corpus)
    candidate_indices = _limit_duplicate_vectors(vectors, k + 1)
    ids, vectors = ids[candidate_indices], vectors[candidate_indices]
    quantised = QuantisedVectors(vectors)
    tile_rows = max(1, TILE_CELLS // len(ids))
    batches = []
    for start in range(0, len(all_queries), tile_rows):
        query_ids = all_query_ids[start : start + tile_rows]
        tile = all_queries[start : start + tile_rows]
        lower_bounds, upper_bounds = QuantisedVectors(tile).product_bounds(quantised)
        is_self_match = query_ids[:, None] == ids
        lower_bounds[is_self_match] = -np.inf
        kth = max(len(ids) - k, 0)
        rows, columns = np.nonzero(
            (upper_bounds >= np.partition(lower_bounds, kth, axis=1)[:, [kth]])
            & ~is_self_match
        )
        scores = np.fmax(_exact_products(tile, vectors, rows, columns), -np.inf)
        candidate_counts = np.bincount(rows, minlength=len(tile))
        top_k = np.lexsort((columns, -scores, rows))[
            positions_in_runs(candidate_counts) < k
        ]
        offsets = lengths_to_offsets(np.minimum(candidate_counts, k))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values[top_k])
            for values in (ids[columns], scores)
        ]
        batches.append(pa.record_batch([query_ids, *list_arrays], CANDIDATES_SCHEMA))
    return pa.Table.from_batches(batches)


def _ranked(finds: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    rows = (row for batch in finds for row in zip(*batch.to_pydict().values()))
    for query_id, block_results in groupby(rows, itemgetter(0)):
        candidates = (
            (-score, vec_id)
            for _, ids, scores in block_results
            for vec_id, score in zip(ids, scores)
        )
        for rank, (negated_score, vec_id) in enumerate(
            heapq.nsmallest(k, candidates), 1
        ):
            yield query_id, rank, vec_id, -negated_score


def _merge_top_k(finds: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-block candidates into each query's top k using a heap. Rows for a query must be contiguous."""
    ranked_rows = _ranked(finds, k)
    while batch_rows := list(islice(ranked_rows, RESULTS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], RANKED_SCHEMA
        )


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    valid_df = vectors_df.selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector"
    ).filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    return materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _block_count(vectors_df: DataFrame, block_components: int) -> int:
    return ceil(
        (vectors_df.agg(F.sum(F.size("vector"))).first()[0] or 1) / block_components
    )


def _group_by_block_pair(
    vectors_df: DataFrame,
    block_col: str,
    other_block_col: str,
    block_counts: dict[str, int],
):
    """Group vectors by block pair, hashing each to one block and replicating it across the other side's blocks."""
    keys = {
        block_col: F.pmod(
            F.hash("id", F.lit(block_col)), F.lit(block_counts[block_col])
        ),
        other_block_col: F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
        ),
        "dimension": F.size("vector"),
    }
    return (
        vectors_df.withColumns(keys)
        .repartition(get_partition_count(vectors_df), *sorted(keys))
        .groupBy(*sorted(keys))
    )


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = NEIGHBOURS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ranks are 1-based, ties prefer
    the smaller id, and self-matches by id are excluded. If there are fewer than ``k`` candidates, all are returned.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the minimum
    vector. An inner product whose terms overflow in both directions scores negative infinity. If either input
    is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    queries = _clean_vectors(queries)
    corpus = _clean_vectors(corpus)
    query_blocks = _block_count(queries, block_components)
    min_corpus_blocks = ceil(
        2 * corpus.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    block_counts = {
        "query_block": query_blocks,
        "corpus_block": max(_block_count(corpus, block_components), min_corpus_blocks),
    }
    candidates_df = (
        _group_by_block_pair(queries, "query_block", "corpus_block", block_counts)
        .cogroup(
            _group_by_block_pair(corpus, "corpus_block", "query_block", block_counts)
        )
        .applyInArrow(
            lambda query_block, corpus_block: _search_block(
                query_block, corpus_block, k
            ),
            "query_id bigint, ids array<bigint>, scores array<double>",
        )
    )
    sorted_df = candidates_df.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(
        partial(_merge_top_k, k=k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )
