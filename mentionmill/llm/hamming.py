"""Hamming-distance similarity join over 64-bit fingerprints, based on the general pigeonhole principle.

Split the bits into m partitions and assign each a search radius of at least -1, with the radii summing to
d - m + 1. Two fingerprints within distance d are then within the radius in at least one partition (Qin et al.,
"GPH: Similarity Search in Hamming Space", 2018). Any such allocation is correct, so each fingerprint uses the
one with the fewest estimated candidates. A fingerprint in a hot bucket skips that partition and uses a larger
radius in another. Estimates only affect performance; the result is exact.

A bit partition's *reach* is its search radius plus one. Reaches sum to d + 1, and 0 skips the partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.sources.scratch import materialize

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16
# Exact sizes are tracked for this many of the largest buckets. The rest are estimated by their average.
TRACKED_BUCKETS = 512
# Tracked buckets are salted into cells of about this many fingerprints to spread them across tasks.
CELL_SIZE = 256
PROBES_PER_BATCH = 500_000


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits, with size statistics for the buckets keyed by those bits."""

    bits: tuple[int, ...]
    tracked_keys: np.ndarray
    tracked_sizes: np.ndarray
    usual_size: float

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints & np.uint64(_mask(self.bits))

    def flips(self, reach: int) -> np.ndarray:
        """Return all XOR masks that flip fewer than ``reach`` of this partition's bits."""
        return np.array(
            [
                _mask(bits)
                for count in range(reach)
                for bits in combinations(self.bits, count)
            ],
            np.uint64,
        )

    def costs(self, fingerprints: np.ndarray, total_reach: int) -> np.ndarray:
        """Estimate the probe and verification cost of each fingerprint at each reach from 0 to ``total_reach``."""
        distances = np.bitwise_count(
            self.keys(fingerprints)[:, None] ^ self.tracked_keys
        )
        tracked_costs = [
            (distances < reach) @ self.tracked_sizes for reach in range(total_reach + 1)
        ]
        return np.column_stack(tracked_costs) + _uniform_costs(
            len(self.bits), self.usual_size, total_reach
        )


def _mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def _uniform_costs(width: int, bucket_size: float, total_reach: int) -> np.ndarray:
    probe_counts = np.cumsum(
        [0.0, *(comb(width, num_flips) for num_flips in range(total_reach))]
    )
    return probe_counts * (PROBE_COST + bucket_size)


def allocate_search_radii(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost reaches, with shape (rows, partitions), and each row's cost, using dynamic programming.

    ``costs[part][row, reach]`` has one column for each reach from 0 to the total being allocated.
    """
    row_indices = np.arange(len(costs[0]))
    total_reach = costs[0].shape[1] - 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(total_reach + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(len(row_indices), total_reach)
    reaches = []
    for choice in reversed(choices):
        reaches.append(choice[row_indices, remaining])
        remaining = remaining - reaches[-1]
    return np.column_stack([remaining, *reversed(reaches)]), min_costs[:, total_reach]


def choose_partition_widths(fingerprint_count: int, max_distance: int) -> list[int]:
    """Choose the bit partition widths with the lowest estimated cost. Larger inputs get fewer, wider partitions."""

    def estimate_cost(widths: list[int]) -> float:
        costs = [
            _uniform_costs(width, fingerprint_count / 2**width, max_distance + 1)[None]
            for width in widths
        ]
        return allocate_search_radii(costs)[1][0]

    return min(
        (
            [(BITS + i) // num_parts for i in range(num_parts)]
            for num_parts in range(1, max_distance + 2)
        ),
        key=estimate_cost,
    )


def _count_bit_co_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    co_occurrences = np.zeros((BITS, BITS))
    for batch in batches:
        bits = (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(
            float
        )
        co_occurrences += bits.T @ bits
    yield pa.record_batch({"bit": np.arange(BITS), "ones": co_occurrences.tolist()})


def bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Return the absolute correlation between each pair of bits across all ``count`` fingerprints."""
    partial_counts_df = fingerprints.mapInArrow(
        _count_bit_co_occurrences, "bit bigint, ones array<double>"
    )
    total_counts_df = partial_counts_df.groupBy("bit").agg(
        F.expr(f"array({', '.join(f'sum(ones[{bit}])' for bit in range(BITS))})")
    )
    joint_probs = (
        np.array([bit_counts for _, bit_counts in sorted(total_counts_df.collect())])
        / count
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(
    correlations: np.ndarray, widths: Sequence[int]
) -> list[tuple[int, ...]]:
    """Group correlated bits so that a fingerprint with a frequent key in one partition has rare keys in the others."""
    off_diagonal = correlations * (1 - np.eye(BITS))
    unassigned = list(range(BITS))
    groups = []
    for width in widths:
        group = [
            unassigned.pop(
                off_diagonal[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    off_diagonal[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(tuple(sorted(group)))
    return groups


def _build_index(
    fingerprints: DataFrame, bit_groups: Sequence[tuple[int, ...]]
) -> DataFrame:
    masks = (
        np.array([_mask(bits) for bits in bit_groups], np.uint64)
        .view(np.int64)
        .tolist()
    )
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    return fingerprints.select(
        F.posexplode(keys).alias("part", "key"), F.col("fingerprint").alias("b")
    )


def _compute_partition_stats(
    index_df: DataFrame, bit_groups: Sequence[tuple[int, ...]], count: int
) -> tuple[list[BitPartition], DataFrame]:
    """Return the bit partitions with their bucket sizes, and the salt count (``cells``) of each tracked bucket."""
    buckets_df = materialize(
        index_df.groupBy("part", "key").count().filter("count > 1").hint("rebalance")
    )
    collisions = dict(
        buckets_df.groupBy("part")
        .agg(F.expr("sum(count * double(count - 1))"))
        .collect()
    )
    tracked_buckets = (
        buckets_df.orderBy(F.desc("count"), "part", "key")
        .limit(TRACKED_BUCKETS)
        .toArrow()
    )
    part_ids, keys, sizes = (column.to_numpy() for column in tracked_buckets.columns)
    parts = []
    for part_id, bits in enumerate(bit_groups):
        tracked_sizes = sizes[part_ids == part_id].astype(np.float32)
        avg_untracked_size = (
            max(
                collisions.get(part_id, 0) - float(tracked_sizes @ (tracked_sizes - 1)),
                0,
            )
            / count
        )
        parts.append(
            BitPartition(
                bits,
                keys[part_ids == part_id].view(np.uint64),
                tracked_sizes,
                avg_untracked_size,
            )
        )
    salt_counts_df = index_df.sparkSession.createDataFrame(tracked_buckets).selectExpr(
        "part", "key", f"ceil(count / {CELL_SIZE}) AS cells"
    )
    return parts, salt_counts_df


def _generate_probes(
    batches: Iterator[pa.RecordBatch], parts: Sequence[BitPartition], total_reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        reaches, _ = allocate_search_radii(
            [part.costs(fingerprints, total_reach) for part in parts]
        )
        for part_id, part in enumerate(parts):
            for reach in np.setdiff1d(reaches[:, part_id], [0]):
                queries = fingerprints[reaches[:, part_id] == reach]
                flip_masks = part.flips(reach)
                for chunk in np.array_split(
                    queries, 1 + len(queries) * len(flip_masks) // PROBES_PER_BATCH
                ):
                    keys = (
                        (part.keys(chunk)[:, None] ^ flip_masks).ravel().view(np.int64)
                    )
                    repeated_queries = np.repeat(chunk, len(flip_masks)).view(np.int64)
                    yield pa.record_batch(
                        {
                            "part": np.full(len(keys), part_id, np.int32),
                            "key": keys,
                            "a": repeated_queries,
                        }
                    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, widths: Sequence[int] | None = None
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of ``fingerprint`` values that differ in at most ``max_distance`` bits.

    Nulls and duplicates are ignored. A pair appears once for each bit partition that finds it. ``widths``
    overrides the partition widths, which are otherwise chosen from the number of fingerprints.
    """
    if not 0 <= max_distance < BITS or (widths and sum(widths) != BITS):
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1}, and the widths must add up to {BITS}"
        )
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    count = distinct_df.count()
    if not count:
        return distinct_df.selectExpr("fingerprint AS a", "fingerprint AS b")
    bit_groups = group_bits(
        bit_correlations(distinct_df, count),
        widths or choose_partition_widths(count, max_distance),
    )
    index_df = _build_index(distinct_df, bit_groups)
    parts, salt_counts_df = _compute_partition_stats(index_df, bit_groups, count)
    generate_probes = partial(
        _generate_probes, parts=parts, total_reach=max_distance + 1
    )
    probes_df = distinct_df.mapInArrow(
        generate_probes, "part int, key bigint, a bigint"
    )

    index_df, probes_df = (
        df.join(F.broadcast(salt_counts_df), ["part", "key"], "left")
        for df in (index_df, probes_df)
    )
    index_df = index_df.selectExpr(
        "part", "key", "pmod(xxhash64(b), ifnull(cells, 1)) AS cell", "b"
    )
    probes_df = probes_df.selectExpr(
        "part", "key", "explode(sequence(0L, ifnull(cells, 1) - 1)) AS cell", "a"
    )
    candidates_df = probes_df.join(index_df, ["part", "key", "cell"])
    return candidates_df.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )
