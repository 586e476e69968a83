"""Weighted source mixing by proportional allocation of fixed-size blocks.

Weights are converted to target word counts, which the Sainte-Laguë method turns into integer block counts, first
per source and then per shard. Each shard concatenates its documents in a seeded order and fills its quota with
as many full passes as fit, then samples the remainder as a contiguous range of blocks from a seeded offset.
Only built-in Spark functions are used, and no step sorts more than one shard of documents.
Only the source table, with one row per source, is ranked in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.llm.corpus import pack_documents, unpack_documents, word_count, words
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    ensure_parallelism,
)
from mentionmill.sources.scratch import materialize

MAX_PASSES = 3
BLOCK_WORDS = 2048
# The block size is reduced if the smallest target would otherwise get fewer blocks than this.
MIN_BLOCKS = 200
SEED = 0


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in cycle])[source_idx % len(cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def apportion_sainte_lague(
    df: DataFrame,
    key_col: str,
    weight_col: str,
    total_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a ``seats`` column, allocating ``total_col`` seats to the highest quotients weight / 1, 3, 5, ...

    Each ``within`` group is allocated independently. Ties are broken by ``key_col``, and zero-weight rows get no
    seats. The cutoff quotient is tightly bounded, so only about one candidate seat per row needs to be
    ranked, regardless of the total.
    """
    group_window = Window.partitionBy(*within)
    share = F.coalesce(
        F.try_divide(weight_col, F.sum(weight_col).over(group_window)), F.lit(0.0)
    )
    margin = F.count("*").over(group_window) / 2 + 1
    bounds_df = df.withColumns(
        {
            "sure": F.greatest(
                F.floor(share * (F.col(total_col) - margin) + 0.5), F.lit(0)
            ),
            "possible": F.floor(share * (F.col(total_col) + margin) + 0.5),
        }
    )
    quotient_window = group_window.orderBy(
        F.desc(F.col(weight_col) / (2 * F.col("seat") - 1)), key_col
    )
    return (
        bounds_df.withColumn(
            "contested", F.col(total_col) - F.sum("sure").over(group_window)
        )
        .withColumn(
            "seat", F.expr("explode(sequence(sure + 1, greatest(possible, sure + 1)))")
        )
        .withColumn(
            "won",
            (F.row_number().over(quotient_window) <= F.col("contested"))
            & (F.col(weight_col) > 0),
        )
        .withColumn(
            "seats",
            F.col("sure")
            + F.count_if("won").over(Window.partitionBy(*within, key_col)),
        )
        .filter("seat = sure + 1")
        .select(*df.columns, "seats")
    )


def _with_targets(sources_df: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Allocate target word counts by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in order of cap / weight. Capping a prefix of that order determines the words per
    unit of weight for the remaining sources, and the correct prefix is the one that maximizes this level.
    """
    cap = F.col("source_size") * float(max_passes)
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "origin")
    capped_words = F.coalesce(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    desc_window = Window.orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("origin")
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * share - capped_words,
        F.sum("weight").over(desc_window),
    )
    target = F.least(
        cap,
        F.col("weight") * F.coalesce(F.max("level").over(global_window), F.lit(0.0)),
    )
    return (
        sources_df.withColumn("level", level).withColumn("target", target).drop("level")
    )


def _source_quotas(
    sizes_df: DataFrame,
    weights: DataFrame,
    share: float,
    max_passes: int,
    block_words: int,
) -> DataFrame:
    max_weights_df = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.expr("double(max(weight)) AS weight")
    )
    # Shard size and shard count both scale with the square root of the source's document count.
    num_shards = F.ceil(F.sqrt(F.count("*")) / 2)
    sources_df = sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size"), num_shards.alias("shards")
    )
    sources_df = sources_df.join(max_weights_df, "origin", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    global_window = Window.partitionBy()
    min_target = F.min(F.nullif("target", F.lit(0.0))).over(global_window)
    block_size = F.greatest(
        F.least(F.floor(min_target / MIN_BLOCKS), F.lit(block_words)), F.lit(1)
    )
    sources_df = _with_targets(sources_df, share, max_passes).withColumn(
        "block", block_size
    )
    total_blocks = F.round(F.sum("target").over(global_window) / F.col("block")).cast(
        "bigint"
    )
    quotas_df = apportion_sainte_lague(
        sources_df.withColumn("all_blocks", total_blocks),
        "origin",
        "target",
        "all_blocks",
    )
    return materialize(quotas_df.withColumnRenamed("seats", "blocks"))


def _assign_shards(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    joined_df = broadcast_or_salted_join(
        df, sources_df.select("origin", "shards"), "origin"
    )
    return joined_df.withColumn("shard", F.pmod("lot", "shards")).drop("shards")


def _shard_quotas(
    sizes_df: DataFrame, sources_df: DataFrame, max_passes: int, seed: int
) -> DataFrame:
    """Compute each shard's number of full ``passes`` and the word range covered by its remaining blocks."""
    shards_df = (
        _assign_shards(sizes_df, sources_df)
        .groupBy("origin", "shard")
        .agg(F.sum("size").alias("shard_size"))
    )
    quotas_df = (
        apportion_sainte_lague(
            shards_df.join(sources_df, "origin"),
            "shard",
            "shard_size",
            "blocks",
            within=["origin"],
        )
        .withColumn("quota", F.expr(f"least(seats * block, {max_passes} * shard_size)"))
        .withColumn("passes", F.expr("quota div greatest(shard_size, 1)"))
        .withColumn("run", F.expr("quota - passes * shard_size"))
        .withColumn("spare_blocks", F.expr("(shard_size - run) div block"))
        .withColumn(
            "run_start",
            F.expr(f"block * pmod(xxhash64({seed}, origin, shard), spare_blocks + 1)"),
        )
    )
    columns = (
        "origin",
        "shard",
        "source_size",
        "target",
        "passes",
        "run_start",
        "run_start + run AS run_end",
    )
    return materialize(quotas_df.selectExpr(*columns))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Plan how many words to sample from each document for a mix of ``share`` times the corpus word count.

    ``weights`` has a ``weight`` per ``source``. Each input row is returned as a ``document`` struct, with its
    ``size`` in words, its source's ``source_size`` and ``target``, and the sampled word count ``taken``. The sample
    is ``passes`` full copies plus an excerpt of ``excerpt_words`` words at offset ``excerpt_start``. At most two
    documents per shard are sliced, and none is sampled more than ``max_passes`` times. The mix is deterministic
    for a given seed, regardless of partitioning. ``columns`` selects the fields of ``document``; omit the text
    column to avoid shuffling it.

    Null text has size 0, and a null source is treated as a regular source. Sources with a missing, null or
    negative weight contribute nothing; if a source has several weights, the maximum is used. Rows with null or
    duplicate ids count separately. If all weighted sources reach their caps, the mix is smaller than requested.
    Empty input returns no rows.
    """
    packed_df = pack_documents(
        ensure_parallelism(documents),
        columns,
        origin=F.struct("source"),
        size=word_count("text"),
        lot=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    sizes_df = materialize(packed_df.drop("document"))
    sources_df = _source_quotas(sizes_df, weights, share, max_passes, block_words)
    quotas_df = _shard_quotas(sizes_df, sources_df, max_passes, seed)
    shard_window = (
        Window.partitionBy("origin", "shard")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        broadcast_or_salted_join(
            _assign_shards(packed_df, sources_df), quotas_df, ["origin", "shard"]
        )
        .withColumn("start", F.sum("size").over(shard_window) - F.col("size"))
        .withColumn(
            "overlap",
            F.expr(
                "greatest(least(start + size, run_end) - greatest(start, run_start), 0)"
            ),
        )
        .selectExpr(
            "document",
            "size",
            "source_size",
            "target",
            "passes * size + overlap AS taken",
            "if(size = 0, 0, passes + overlap div size) AS passes",
            "if(overlap IN (0, size), 0, greatest(run_start - start, 0)) AS excerpt_start",
            "if(overlap = size, 0, overlap) AS excerpt_words",
        )
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Expand a mix plan into one row per full document pass, plus one row per excerpt with the excerpt as its text."""
    copies_df = plan.filter("taken > 0").withColumn(
        "copy", F.expr("explode(sequence(1, passes + int(excerpt_words > 0)))")
    )
    excerpt = F.slice(
        words("document.text", r"\S+\s*"),
        F.col("excerpt_start") + 1,
        F.col("excerpt_words"),
    )
    return unpack_documents(
        copies_df, F.when(F.col("copy") > F.col("passes"), F.array_join(excerpt, ""))
    )
