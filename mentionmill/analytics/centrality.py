"""Weighted PageRank on the co-mention graph.

News items are never expanded into edges, which would be quadratic in the size of a digest (an item with very
many entities). Instead, scores are summed per news item and propagated back to its entities, minus each
entity's own contribution, so each iteration is linear in the number of links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.analytics.blocks import (
    BLOCK_SIZE,
    both_ways,
    large_groups,
    member_pairs,
    set_fingerprint,
)
from mentionmill.analytics.propagation import news_sums, sharded
from mentionmill.operators.conform import LINK_KEY
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    estimate_partition_count,
)
from mentionmill.sources.scratch import materialize, settled

# Approximate window partition size used when numbering the members of a digest.
NUMBERING_GROUP = 4096
# Estimated number of entity pairs per link for regular (non-digest) news items.
PAIRS_PER_LINK = 2


def _digest_member_bit_positions(digest_links: DataFrame) -> DataFrame:
    """Return each member's digest set fingerprint (``circle``) and unique bitmap position (``word``, ``bit``).

    Entities are numbered within their largest digest, which keeps that digest's bitmap dense.
    """
    members = digest_links.groupBy("entity_id").agg(
        set_fingerprint("news_id").alias("circle"),
        F.max(F.struct("group_size", "news_id")).alias("home"),
    )
    salt = F.expr(
        f"pmod(xxhash64(entity_id), ceil(home.group_size / {NUMBERING_GROUP}))"
    )
    bit_index = (
        F.row_number().over(Window.partitionBy("home", "part").orderBy("entity_id")) - 1
    )
    indexed_members = members.withColumn("part", salt).withColumn("seat", bit_index)
    word_expr = "(home.news_id, part, seat div 64 AS number) AS word"
    return materialize(
        indexed_members.selectExpr(
            "entity_id", "circle", word_expr, "1L << (seat % 64) AS bit"
        )
    )


def neighbour_counts(links: DataFrame, digest_size: int = BLOCK_SIZE) -> DataFrame:
    """Count the distinct entities that each entity shares a news item with.

    Regular news items are expanded into pairs. Digests are encoded as membership bitmaps, which are ORed once
    per distinct set of digests.
    """
    digests = large_groups(links, ["news_id"], digest_size)
    regular_links = broadcast_or_salted_join(links, digests, "news_id", "left_anti")
    pairs = member_pairs(regular_links, ["news_id"], "entity_id", digest_size, digests)
    num_partitions = estimate_partition_count(links, PAIRS_PER_LINK * links.count())
    pairs = both_ways(
        pairs.select("a", "b").repartition(num_partitions, "a", "b").distinct()
    )
    if digests.isEmpty():
        return pairs.groupBy("a").count().toDF("entity_id", "neighbour_count")

    digest_links = materialize(broadcast_or_salted_join(links, digests, "news_id"))
    members = _digest_member_bit_positions(digest_links)
    bitmap_agg = F.bit_or("bits").alias("bits")
    link_bits = broadcast_or_salted_join(
        digest_links, members.withColumnRenamed("bit", "bits"), "entity_id"
    )
    digest_bitmaps = materialize(link_bits.groupBy("news_id", "word").agg(bitmap_agg))
    joined_bitmaps = broadcast_or_salted_join(
        materialize(link_bits.select("circle", "news_id").distinct()),
        digest_bitmaps,
        "news_id",
    )
    merged_bitmaps = materialize(
        joined_bitmaps.groupBy("circle", "word").agg(bitmap_agg)
    )
    sizes = materialize(
        merged_bitmaps.groupBy("circle").agg(
            F.expr("sum(bit_count(bits)) - 1 AS neighbours")
        )
    )

    pairs = broadcast_or_salted_join(
        pairs, members.selectExpr("entity_id AS a", "circle"), "a", "left"
    )
    pairs = broadcast_or_salted_join(
        pairs, members.selectExpr("entity_id AS b", "word", "bit"), "b", "left"
    )
    non_digest_pairs = broadcast_or_salted_join(
        pairs, merged_bitmaps, ["circle", "word"], "left"
    ).filter("ifnull(bits & bit, 0) = 0")
    digest_neighbour_counts = broadcast_or_salted_join(members, sizes, "circle").select(
        "entity_id", "neighbours"
    )
    counts = digest_neighbour_counts.union(non_digest_pairs.selectExpr("a", "1L"))
    return counts.groupBy("entity_id").agg(F.sum("neighbours").alias("neighbour_count"))


def _sum_neighbour_contributions(given: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each link, sum the contributions of the other entities in the same news item."""
    return news_sums(given, sizes).repeat(sizes, axis=1) - given


def _compute_pagerank_scores(links: DataFrame, steps: int, damping: float) -> DataFrame:
    co_mention_count = F.count("*").over(Window.partitionBy("news_id")) - 1
    links_by_news = links.dropna(subset="news_id").repartition(
        estimate_partition_count(links), "news_id"
    )
    weighted_degrees = settled(
        links_by_news.withColumn("others", co_mention_count)
        .groupBy("entity_id")
        .agg(F.sum("others").alias("total"))
    )
    uniform_score = 1 / max(weighted_degrees.filter("total > 0").count(), 1)
    scores = weighted_degrees.dropna().withColumn("score", F.lit(uniform_score))
    updated_score = (1 - damping) * uniform_score + damping * F.col("inflow")
    with sharded(links.dropna()) as graph:
        for _ in range(steps):
            # Contribution per unit of edge weight, sent to every other entity in each of the entity's news items.
            contributions = scores.selectExpr(
                "entity_id", "if(total > 0, score / total, 0D) AS given"
            )
            inflows = graph.propagate(
                contributions, _sum_neighbour_contributions, ["inflow"]
            )
            scores = settled(
                inflows.join(weighted_degrees, "entity_id").select(
                    "entity_id", "total", updated_score.alias("score")
                )
            )
    return scores.filter("total > 0").drop("total")


def pagerank(
    links: DataFrame, steps: int = 20, damping: float = 0.85, hub_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the PageRank score and neighbour count of every entity with at least one co-mention."""
    links = links.select(*LINK_KEY)
    return settled(neighbour_counts(links, hub_size)).join(
        _compute_pagerank_scores(links, steps, damping), "entity_id"
    )
