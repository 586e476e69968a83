"""Skew-tolerant joins, partition sizing and surrogate key assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from mentionmill.session import get_parallelism
from mentionmill.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.mentionmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 48 * 1024 * 1024
# Approximate lower and upper bounds on the ratio of in-memory size to on-disk size.
LEAST_EXPANSION, MOST_EXPANSION = 2, 100
# Approximate size above which Spark automatically splits a file across tasks.
SPLIT_BYTES = 128 * 1024 * 1024
# Rows one task can sort or aggregate in memory, and the approximate on-disk size of that many links.
TASK_ROWS, TASK_BYTES = 1_000_000, 4 * 1024 * 1024
MAX_TASKS = 20_000
MAX_JOIN_SALTS = 1000
ID_BUCKETS_PER_TASK = 16


def get_partition_count(df: DataFrame) -> int:
    """Return the partition count for steps that cost more per byte than Spark assumes when coalescing partitions."""
    return get_parallelism(df.sparkSession)


def estimate_partition_count(df: DataFrame, row_count: int | None = None) -> int:
    """Estimate a partition count that keeps partitions small, from ``row_count`` or else the input file size."""
    if row_count is None:
        row_count = (
            _estimate_scan_bytes(df) * TASK_ROWS // TASK_BYTES if df.inputFiles() else 0
        )
        # Spark reports the maximum possible size for a source whose size is unknown.
        row_count = row_count if row_count < 2**50 else 0
    return max(get_partition_count(df), min(row_count // TASK_ROWS, MAX_TASKS))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input is only a few small files."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        0 < len(df.inputFiles()) < cores
        and _estimate_scan_bytes(df) < cores * SPLIT_BYTES
    )
    return df.repartition(cores) if needs_repartition else df


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast table size, in bytes, configured for the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which tends to be too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_scan_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def _build_size_expr(value_expr: str, kind: DataType, depth: int = 0) -> str:
    """Build a SQL expression for the in-memory size of a value in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"8L + ifnull(octet_length({value_expr}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _build_size_expr(
                        f"{value_expr}.`{field.name}`", field.dataType, depth
                    )
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        item_var = f"item{depth}"
        acc_var = f"total{depth}"
        item_size = _build_size_expr(item_var, kind.elementType, depth + 1)
        if item_var not in item_size:
            return f"24L + ({item_size}) * ifnull(array_size({value_expr}), 0)"
        return f"ifnull(aggregate({value_expr}, 24L, ({acc_var}, {item_var}) -> {acc_var} + {item_size}), 8L)"
    return "8L"


def _measure_size_bytes(df: DataFrame) -> int:
    size_exprs = [
        "8L",
        *(_build_size_expr(f"`{field.name}`", field.dataType) for field in df.schema),
    ]
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit, scanning it only if the size estimate is inconclusive."""
    limit = broadcast_limit(df)
    estimated_bytes = _estimate_size_bytes(df)
    if estimated_bytes * LEAST_EXPANSION > limit:
        return False
    return estimated_bytes * MOST_EXPANSION <= limit or _measure_size_bytes(df) <= limit


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition for a partitioned write, so small partitions get one file and large ones span many tasks.

    Small inputs are repartitioned explicitly, or Spark would write every partition sequentially in one task.
    """
    is_small = _estimate_size_bytes(df) * LEAST_EXPANSION <= broadcast_limit(df)
    return (
        df.repartition(get_partition_count(df), column)
        if is_small
        else df.hint("rebalance", column)
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to potentially skewed data.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle.
    """
    return aggregated.hint("rebalance")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across tasks.

    A single fixed-memory pass finds every key with more than one task's share of the rows. Only the lookup
    rows for those keys are replicated. Spark chooses the partition count unless ``tasks`` is given.
    """
    num_salts = min(get_partition_count(df), MAX_JOIN_SALTS)
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))
    row_hash = F.hash(
        *(column for column, dtype in dtypes.items() if "map<" not in dtype)
    )
    hot_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], 1 / num_salts).first()[0]
    )
    # Without hot keys the salt is constant. Spark optimizes it out of the join, losing the requested partition count.
    if hot_hashes or not tasks:
        is_hot = key_hash.isin(hot_hashes)
        row_salt = F.when(is_hot, F.pmod(row_hash, F.lit(num_salts))).otherwise(0)
        lookup_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        )
        df, lookup, keys = (
            df.withColumn("salt", row_salt),
            lookup.withColumn("salt", lookup_salts),
            [*keys, "salt"],
        )
    df, lookup = (
        side.repartition(tasks, *keys) if tasks else side for side in (df, lookup)
    )
    return df.join(lookup, list(keys), how).drop("salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a smaller lookup table on keys that may be low-cardinality or skewed.

    Broadcast the lookup if it fits the broadcast limit; otherwise salt the hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how, tasks)


def shuffle_hash_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner shuffle hash join, which sorts neither side. The lookup must have few rows per key.

    Each task holds its lookup partition in memory, so the partition count scales with the input size.
    """
    num_partitions = max(estimate_partition_count(df), estimate_partition_count(lookup))
    if num_partitions > get_partition_count(df):
        df, lookup = (side.repartition(num_partitions, *keys) for side in (df, lookup))
    return df.join(lookup.hint("shuffle_hash"), list(keys))


def broadcast_or_hash_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Use a broadcast join to avoid a shuffle if the lookup fits the limit; otherwise use ``shuffle_hash_join``."""
    return (
        df.join(F.broadcast(lookup), list(keys))
        if fits_broadcast(lookup)
        else shuffle_hash_join(df, lookup, keys)
    )


def semi_join_history(
    history: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the history rows whose join key appears in the batch.

    For a small batch the history is only scanned. For a large one it is shuffled once, but not sorted or aggregated.
    """
    batch_keys = batch.select(*on)
    if fits_broadcast(batch_keys):
        return history.join(F.broadcast(batch_keys), list(on), "left_semi")
    return shuffle_hash_join(history, batch_keys.distinct(), on)


def anti_join_history(
    batch: DataFrame, history: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose join key is not in the history. Keys containing a null never match."""
    return batch.join(
        semi_join_history(history.select(*on), batch, on).distinct(),
        list(on),
        "left_anti",
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null ``column`` values missing from the parent. A hot key is shuffled once per task."""
    # Avoid an anti join, which Spark would push below the aggregation and apply to every row.
    child_keys, parent_keys = (
        side.select(column, F.lit(side is parent).alias("is_known"))
        for side in (child, parent)
    )
    all_keys = (
        child_keys.union(parent_keys)
        .dropna()
        .groupBy(column)
        .agg(F.bool_or("is_known").alias("is_known"))
    )
    return materialize(all_keys.filter("NOT is_known").select(column))


def assign_surrogate_keys(
    df: DataFrame, id_column: str, key: Sequence[str], last_id: int
) -> DataFrame:
    """Assign unique ids greater than ``last_id`` in a single shuffle. Rows must be unique on ``key``.

    Each of n hash buckets assigns every n-th id in key order. This leaves small gaps, but the ids are
    independent of input order and therefore deterministic across task retries.
    """
    num_buckets = ID_BUCKETS_PER_TASK * get_partition_count(df)
    bucket = F.pmod(F.xxhash64(*key), F.lit(num_buckets))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint")
    )
    return df.withColumn(
        id_column, (row_number - 1) * num_buckets + bucket + (last_id + 1)
    )
