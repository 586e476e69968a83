"""Co-occurrence analysis of entities that are repeatedly mentioned in the same news items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.analytics.blocks import (
    BLOCK_SIZE,
    both_ways,
    large_groups,
    member_pairs,
    set_fingerprint,
)
from mentionmill.analytics.trends import typed
from mentionmill.operators.conform import LINK_KEY
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    estimate_partition_count,
)
from mentionmill.sources.scratch import materialize


def deduplicate_digests(
    links: DataFrame, digest_size: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate digests (news items with very many entities) by entity set.

    Returns the remaining links and digests, with the number of occurrences in ``copies``.
    """
    links = links.select(*LINK_KEY)
    digests = large_groups(links, ["news_id"], digest_size)
    if digests.isEmpty():
        return links.withColumn("copies", F.lit(1)), digests.withColumn(
            "copies", F.lit(1)
        ).limit(0)
    digest_links = broadcast_or_salted_join(links, digests, "news_id")
    deduplicated_digests = materialize(
        digest_links.groupBy("news_id", "group_size")
        .agg(set_fingerprint("entity_id").alias("fingerprint"))
        .groupBy("fingerprint", "group_size")
        .agg(F.min("news_id").alias("news_id"), F.count("*").alias("copies"))
        .drop("fingerprint")
    )
    regular_links = broadcast_or_salted_join(
        links, digests, "news_id", "left_anti"
    ).withColumn("copies", F.lit(1))
    return (
        regular_links.unionByName(
            broadcast_or_salted_join(
                links, deduplicated_digests.drop("group_size"), "news_id"
            )
        ),
        deduplicated_digests,
    )


def pair_counts(links: DataFrame, digests: DataFrame, digest_size: int) -> DataFrame:
    """Count ``shared_news`` for each co-occurring pair ``a`` < ``b`` in the output of ``deduplicate_digests``."""
    pairs = member_pairs(
        links, ["news_id", "copies"], "entity_id", digest_size, digests
    )
    partitioned_pairs = pairs.repartition(estimate_partition_count(links), "a", "b")
    return partitioned_pairs.groupBy("a", "b").agg(F.sum("copies").alias("shared_news"))


def repeated_pairs(links: DataFrame, digest_size: int = BLOCK_SIZE) -> DataFrame:
    """Return entity pairs ``a`` < ``b`` that share at least two news items, with the exact count (``shared_news``).

    Generating all pairs in a digest is quadratic in its size, and few of them repeat unless the digest
    has duplicates. Each entity's largest single-copy digest is therefore excluded from pair generation.
    A pair loses at most one shared item this way, the smaller of its two excluded digests, so pairs that
    share two items are still found. A lookup on that digest then corrects the count.
    """
    links, digests = deduplicate_digests(links, digest_size)
    single_copy_digests = digests.filter("copies = 1").drop("copies")
    if single_copy_digests.isEmpty():
        return pair_counts(links, digests, digest_size).filter("shared_news >= 2")

    digest_links = materialize(
        broadcast_or_salted_join(links, single_copy_digests, "news_id")
    )
    excluded_digests = materialize(
        digest_links.groupBy("entity_id").agg(
            F.max(F.struct("group_size", "news_id")).alias("digest")
        )
    )
    pruned_links = links.join(
        excluded_digests.select("entity_id", "digest.news_id"), LINK_KEY, "left_anti"
    )
    pairs = (
        pair_counts(pruned_links, digests, digest_size)
        .join(excluded_digests.toDF("a", "digest_a"), "a", "left")
        .join(excluded_digests.toDF("b", "digest_b"), "b", "left")
        .withColumn("news_id", F.least("digest_a", "digest_b")["news_id"])
        .withColumn("entity_id", F.expr("if(news_id = digest_a.news_id, b, a)"))
        .join(
            digest_links.select(*LINK_KEY, F.lit(1).alias("in_digest")),
            LINK_KEY,
            "left",
        )
    )
    return pairs.selectExpr(
        "a", "b", "shared_news + coalesce(in_digest, 0) AS shared_news"
    ).filter("shared_news >= 2")


def _news_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("entity_id").agg(F.count("*").alias("news"))


def co_mention_lift(links: DataFrame) -> DataFrame:
    """Compute the lift of each repeated pair: observed co-mentions divided by those expected under independence."""
    news_counts = materialize(_news_counts(links))
    total_news_count = links.agg(F.count_distinct("news_id").cast("double")).scalar()
    pairs = (
        repeated_pairs(links)
        .join(news_counts.toDF("a", "news_a"), "a")
        .join(news_counts.toDF("b", "news_b"), "b")
    )
    return pairs.select(
        F.col("a").alias("entity_a"),
        F.col("b").alias("entity_b"),
        "shared_news",
        "news_a",
        "news_b",
        (
            F.col("shared_news")
            * total_news_count
            / (F.col("news_a").cast("double") * F.col("news_b"))
        ).alias("lift"),
    )


def most_similar_by_type(
    entities: DataFrame, links: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each entity's ``top_n`` related entities per type, ranked by Jaccard similarity of their news items."""
    entity_details = materialize(
        typed(entities)
        .join(_news_counts(links), "entity_id")
        .select("entity_id", "news", "entity_name", "entity_type_id")
    )
    similarities = (
        both_ways(repeated_pairs(links))
        .toDF("entity_id", "related_id", "shared_news")
        .join(entity_details.select("entity_id", "news"), "entity_id")
        .join(
            entity_details.toDF(
                "related_id", "related_news", "related_name", "related_type"
            ),
            "related_id",
        )
        .withColumn(
            "similarity", F.expr("shared_news / (news + related_news - shared_news)")
        )
    )
    # Spark also applies the rank limit before the shuffle, so even high-degree entities shuffle few rows.
    rank_window = Window.partitionBy("entity_id", "related_type").orderBy(
        F.desc("similarity"), F.desc("shared_news"), "related_id"
    )
    ranked = similarities.withColumn(
        "related_rank", F.row_number().over(rank_window)
    ).filter(F.col("related_rank") <= top_n)
    return ranked.select(
        "entity_id",
        "related_type",
        "related_rank",
        "related_id",
        "related_name",
        "shared_news",
        "similarity",
    )
