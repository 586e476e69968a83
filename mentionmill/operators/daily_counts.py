"""Build the daily mart: mention counts per entity, date, source and type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.operators.conform import NEWS_KEY
from mentionmill.operators.partitioning import (
    shuffle_hash_join,
    broadcast_or_hash_join,
    broadcast_or_salted_join,
    find_orphan_keys,
)
from mentionmill.operators.rules import Rules
from mentionmill.sources.scratch import materialize

DAILY_KEY = ["entity_id", "news_date", "news_src_id", "entity_type_id"]
# The only news columns that the aggregation needs.
COUNTED_NEWS_COLUMNS = ["news_id", "news_date", "news_src_id"]


def count_links(news: DataFrame, links: DataFrame) -> DataFrame:
    """Count links per entity id, date and source.

    Joins on the entity start from this pre-aggregation to avoid skew: even the most mentioned
    entity has only one row per date and source.
    """
    dated_links = broadcast_or_hash_join(
        links.select("news_id", "entity_id"),
        news.select(*COUNTED_NEWS_COLUMNS),
        ["news_id"],
    )
    return dated_links.groupBy("entity_id", "news_date", "news_src_id").agg(
        F.count("*").alias("mention_qnt")
    )


def _resolve_targets(entity: DataFrame, rules: Rules) -> DataFrame:
    """Map each typed entity (``linked_name``) to each synonym rule's ``target_id`` and name, or to itself if none."""
    target_lookup = entity.select(
        F.col("entity_id").alias("target_id"), F.col("entity_name").alias("target_name")
    )
    synonym_targets = materialize(
        broadcast_or_salted_join(target_lookup, rules.synonyms, "target_name")
    )
    return broadcast_or_salted_join(
        entity.filter(F.col("entity_type_id").isNotNull()),
        synonym_targets,
        "entity_name",
        "left",
    ).select(
        "entity_id",
        "entity_type_id",
        F.col("entity_name").alias("linked_name"),
        F.coalesce("target_id", "entity_id").alias("target_id"),
        F.coalesce("target_name", "entity_name").alias("entity_name"),
    )


def build_target_mapping(entity: DataFrame, rules: Rules) -> DataFrame:
    """Map ``entity_id`` to ``target_id``, with one row for each time a link counts towards that target.

    Rules are reapplied here so they also cover links loaded before the rules were added. Matching
    ignores types: a synonym counts towards every entity with the target name, and an exception hides
    every entity with its name. Counts keep the linked entity's own type.
    """
    visible_targets = broadcast_or_salted_join(
        _resolve_targets(entity, rules),
        rules.exceptions.select("entity_name"),
        "entity_name",
        "left_anti",
    )
    return visible_targets.select("entity_id", "entity_type_id", "target_id")


def trace_mentions(
    news: DataFrame, entity: DataFrame, links: DataFrame, rules: Rules
) -> DataFrame:
    """Return the lineage of each link, with one row per target entity.

    ``outcome`` is ``own`` (the linked entity), ``folded`` (a synonym target) or ``hidden`` (excluded by an exception).
    ``mention_qnt`` is the row's contribution to the daily mart.
    """
    hidden_names = rules.exceptions.select(
        "entity_name", F.lit("hidden").alias("outcome")
    ).distinct()
    targets = _resolve_targets(entity, rules)
    outcomes = broadcast_or_salted_join(
        targets.groupBy(*targets.columns).count(), hidden_names, "entity_name", "left"
    ).selectExpr(
        "entity_id AS linked_id",
        "target_id AS entity_id",
        "linked_name",
        "entity_name",
        "entity_type_id",
        "ifnull(outcome, if(target_id = entity_id, 'own', 'folded')) AS outcome",
        "if(outcome IS NULL, count, 0) AS mention_qnt",
    )
    link_keys = links.selectExpr("news_id", "entity_id AS linked_id")
    lineage = broadcast_or_salted_join(
        link_keys, materialize(outcomes), "linked_id"
    ).join(news, "news_id")
    return lineage.select(
        "news_id", *outcomes.columns[:2], *NEWS_KEY, *outcomes.columns[2:]
    )


def _map_to_targets(counts: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        shuffle_hash_join(counts, targets, ["entity_id"])
        .drop("entity_id")
        .withColumnRenamed("target_id", "entity_id")
    )


def compute_daily_mentions(
    news: DataFrame, entity: DataFrame, links: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the daily mart rows for the given news and links."""
    target_counts = _map_to_targets(
        count_links(news, links), build_target_mapping(entity, rules)
    )
    return target_counts.groupBy(*DAILY_KEY).agg(
        F.sum("mention_qnt").alias("mention_qnt")
    )


def find_invalid_links(
    news: DataFrame, entity: DataFrame, links: DataFrame
) -> DataFrame:
    """Return links whose news item, entity or entity type is missing, with a ``reason`` column.

    The few invalid ids are found among the distinct ids first, so the links themselves only need to be scanned.
    """
    news_errors = find_orphan_keys(links, news, "news_id").withColumn(
        "news_fault", F.lit("no_news")
    )
    type_flags = entity.selectExpr(
        "entity_id", "entity_type_id IS NOT NULL AS has_type"
    )
    invalid_entities = (
        links.select("entity_id")
        .distinct()
        .join(type_flags, "entity_id", "left")
        .filter("has_type IS NOT TRUE")
    )
    entity_errors = invalid_entities.selectExpr(
        "entity_id",
        "if(has_type IS NULL, 'no_entity', 'no_entity_type') AS entity_fault",
    )
    flagged = broadcast_or_salted_join(
        broadcast_or_salted_join(links, news_errors, "news_id", "left"),
        materialize(entity_errors),
        "entity_id",
        "left",
    )
    reason = F.coalesce("news_fault", "entity_fault").alias("reason")
    return flagged.select(*links.columns, reason).dropna(subset="reason")


def merge_counts(
    existing: DataFrame, delta: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Merge incremental counts into the existing rows, summing ``mention_qnt`` per key.

    Other columns take their maximum value, so the load time advances only where the count changed.
    """
    other_aggs = (
        F.max(column).alias(column)
        for column in existing.columns
        if column not in (*key_columns, "mention_qnt")
    )
    return (
        existing.unionByName(delta)
        .groupBy(*key_columns)
        .agg(F.sum("mention_qnt").alias("mention_qnt"), *other_aggs)
    )


def compute_rule_impact(
    news: DataFrame,
    entity: DataFrame,
    links: DataFrame,
    old_rules: Rules,
    new_rules: Rules,
) -> DataFrame:
    """Return the daily counts that differ between two rule sets.

    The entity-to-target mappings are compared first, so only links that map to an affected target are counted.
    """
    weights = materialize(
        build_target_mapping(entity, old_rules)
        .withColumn("is_new", F.lit(False))
        .unionByName(
            build_target_mapping(entity, new_rules).withColumn("is_new", F.lit(True))
        )
        .groupBy("entity_id", "entity_type_id", "target_id")
        .agg(
            F.count_if(~F.col("is_new")).alias("old_weight"),
            F.count_if("is_new").alias("new_weight"),
        )
    )
    affected_targets = weights.filter("old_weight != new_weight").select("target_id")
    weights = materialize(weights.join(affected_targets, "target_id", "left_semi"))
    counts = count_links(news, links.join(weights, "entity_id", "left_semi"))
    comparison = (
        _map_to_targets(counts, weights)
        .groupBy(*DAILY_KEY)
        .agg(
            F.sum(F.col("mention_qnt") * F.col("old_weight")).alias("old_qnt"),
            F.sum(F.col("mention_qnt") * F.col("new_weight")).alias("new_qnt"),
        )
    )
    change_kind = (
        F.when(F.col("old_qnt") == 0, "added")
        .when(F.col("new_qnt") == 0, "removed")
        .otherwise("changed")
    )
    return comparison.filter("old_qnt != new_qnt").withColumn(
        "change_kind", change_kind
    )
