"""Comparison of news sources by entity coverage, mention volume and time to first mention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.analytics.trends import dated_links, mention_counts, typed
from mentionmill.operators.partitioning import broadcast_or_salted_join
from mentionmill.sources.scratch import materialize


def voice_shares(news: DataFrame, entities: DataFrame, links: DataFrame) -> DataFrame:
    """Compute share of voice per entity and source. An ``emphasis`` of 1 indicates average coverage."""
    counts = materialize(
        mention_counts(news, entities, links, "news_src_id").drop(
            "entity_name", "entity_type_id"
        )
    )
    source_totals = materialize(
        counts.groupBy("news_src_id").agg(F.sum("mention_qnt").alias("source_total"))
    )
    grand_total = source_totals.agg(F.sum("source_total")).scalar()
    counts_with_totals = counts.withColumn(
        "entity_total", F.sum("mention_qnt").over(Window.partitionBy("entity_id"))
    )
    source_share = F.col("mention_qnt") / F.col("source_total")
    return broadcast_or_salted_join(
        counts_with_totals, source_totals, "news_src_id"
    ).select(
        "entity_id",
        "news_src_id",
        "mention_qnt",
        (F.col("mention_qnt") / F.col("entity_total")).alias("entity_share"),
        source_share.alias("source_share"),
        (source_share / (F.col("entity_total") / grand_total)).alias("emphasis"),
    )


def _source_pairs(df: DataFrame, join_keys: list[str], value_column: str) -> DataFrame:
    """Self-join on ``join_keys`` to pair sources and their values. Each key has one row per source, limiting fan-out."""
    left, right = (
        df.select(
            *join_keys,
            F.col("news_src_id").alias(f"source_{side}"),
            F.col(value_column).alias(f"{value_column}_{side}"),
        )
        for side in "ab"
    )
    return left.join(right, join_keys).filter("source_a < source_b")


def weekly_similarity(
    news: DataFrame, entities: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute the cosine similarity of entity mention counts for each week and pair of sources active that week."""
    weekly_counts = materialize(
        mention_counts(news, entities, links, "week_start", "news_src_id").select(
            "week_start",
            "entity_id",
            "news_src_id",
            F.col("mention_qnt").cast("double").alias("qnt"),
        )
    )
    pair_key = ["week_start", "source_a", "source_b"]
    dot_products = (
        _source_pairs(weekly_counts, ["week_start", "entity_id"], "qnt")
        .groupBy(*pair_key)
        .agg(
            F.count("*").alias("shared_entities"),
            F.sum(F.col("qnt_a") * F.col("qnt_b")).alias("product"),
        )
    )
    norms = weekly_counts.groupBy("week_start", "news_src_id").agg(
        F.sqrt(F.sum(F.col("qnt") ** 2)).alias("norm")
    )
    pair_stats = (
        _source_pairs(norms, ["week_start"], "norm")
        .join(dot_products, pair_key, "left")
        .fillna(0)
    )
    return pair_stats.select(
        *pair_key,
        "shared_entities",
        F.expr("product / (norm_a * norm_b)").alias("cosine"),
    )


def first_mentions(news: DataFrame, entities: DataFrame, links: DataFrame) -> DataFrame:
    """Compute how often each source was first to mention an entity, and its median lag, per entity type.

    Only entities mentioned by more than one source are included.
    """
    first_dates = (
        dated_links(news, links)
        .groupBy("entity_id", "news_src_id")
        .agg(F.min("news_date").alias("first_date"))
    )
    entity_window = Window.partitionBy("entity_id")
    lags = (
        first_dates.join(
            typed(entities).select("entity_id", "entity_type_id"), "entity_id"
        )
        .withColumn(
            "lag", F.datediff("first_date", F.min("first_date").over(entity_window))
        )
        .withColumns(
            {
                "sources": F.count("*").over(entity_window),
                "leaders": F.count_if(F.col("lag") == 0).over(entity_window),
            }
        )
        .filter("sources > 1")
    )
    # Spark's exact median keeps one counter per distinct value, which is cheap as lags in days have low cardinality.
    return lags.groupBy("news_src_id", "entity_type_id").agg(
        F.count("*").alias("entity_count"),
        F.count_if(F.expr("lag = 0 AND leaders = 1")).alias("sole_firsts"),
        F.count_if(F.expr("lag = 0 AND leaders > 1")).alias("shared_firsts"),
        F.median("lag").alias("median_lag_days"),
    )
