"""Audit and deduplication helpers for curating entities, synonym rules and exception rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.operators.conform import ENTITY_KEY, LINK_KEY
from mentionmill.operators.partitioning import broadcast_or_salted_join
from mentionmill.operators.rules import Rules
from mentionmill.sources.scratch import materialize


def with_link_count(entity: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``link_count`` to each entity, defaulting to 0."""
    counts = links.groupBy("entity_id").agg(F.count("*").alias("link_count"))
    return entity.join(counts, "entity_id", "left").fillna(0, ["link_count"])


def _aggregate_by_name(
    names: DataFrame, entity: DataFrame, links: DataFrame
) -> DataFrame:
    """Count the stored entities and their links for each ``name``, across all entity types."""
    matched_entities = broadcast_or_salted_join(
        entity.withColumnRenamed("entity_name", "name"),
        names.toDF("name"),
        "name",
        "left_semi",
    )
    aggregations = F.count("*").alias("entities"), F.sum("link_count").alias(
        "link_count"
    )
    return with_link_count(matched_entities, links).groupBy("name").agg(*aggregations)


def audit_synonyms(
    synonyms: DataFrame, entity: DataFrame, links: DataFrame
) -> DataFrame:
    """Report each synonym rule's entity and link counts, and flag conflicts with other rules."""
    rules = synonyms.withColumns(
        {"name": F.upper("synonym_nm"), "target": F.upper("entity_nm")}
    )
    name_stats = materialize(
        _aggregate_by_name(
            rules.select("name").union(rules.select("target")), entity, links
        )
    )
    edges = rules.groupBy("name", "target").agg(F.count("*").alias("spellings"))
    out_degrees = edges.groupBy("name").agg(F.count("*").alias("targets"))
    joined = (
        rules.join(edges, ["name", "target"])
        .join(out_degrees, "name")
        .join(out_degrees.toDF("target", "onward_targets"), "target", "left")
        .join(name_stats.toDF("name", "synonym_entities", "link_count"), "name", "left")
        .join(
            name_stats.select("name", "entities").toDF("target", "target_entities"),
            "target",
            "left",
        )
    )
    count_columns = ["synonym_entities", "target_entities", "link_count"]
    is_self_loop = F.col("name") == F.col("target")
    return joined.fillna(0, count_columns).select(
        "synonym_nm",
        "entity_nm",
        *count_columns,
        is_self_loop.alias("is_self"),
        (~is_self_loop & F.col("onward_targets").isNotNull()).alias("is_chained"),
        (F.col("spellings") > 1).alias("is_doubled"),
        (F.col("targets") > 1).alias("is_ambiguous"),
    )


def audit_exceptions(
    exceptions: DataFrame, stage: DataFrame, entity: DataFrame, links: DataFrame
) -> DataFrame:
    """Count what each exception rule blocks at load time (by name and type) and hides in the marts (by name only)."""
    rules = exceptions.withColumn("name", F.upper("entity_name"))
    raw_name_counts = stage.groupBy("entity_nm", "entity_type").agg(
        F.count("*").alias("rows")
    )
    is_blocked = F.coalesce(
        F.col("entity_type") == F.col("entity_type_id"), F.lit(False)
    )
    staged_counts = (
        broadcast_or_salted_join(
            raw_name_counts.withColumn("name", F.upper("entity_nm")), rules, "name"
        )
        .groupBy("entity_name")
        .agg(
            F.sum(F.when(is_blocked, F.col("rows"))).alias("blocked_rows"),
            F.sum(F.when(~is_blocked, F.col("rows"))).alias("passed_rows"),
        )
    )
    hidden_counts = _aggregate_by_name(rules.select("name"), entity, links).toDF(
        "name", "hidden_entities", "hidden_links"
    )
    count_columns = ["blocked_rows", "passed_rows", "hidden_entities", "hidden_links"]
    joined = rules.join(staged_counts, "entity_name", "left").join(
        hidden_counts, "name", "left"
    )
    return joined.fillna(0, count_columns).select(
        "entity_name", "entity_type_id", *count_columns
    )


def find_type_conflicts(entity: DataFrame, links: DataFrame) -> DataFrame:
    """Find names stored under multiple types, with each type's share of the name's links.

    A small share suggests tagger errors. These matter because the marts apply synonyms across types.
    """
    normalized = entity.dropna(subset=ENTITY_KEY).withColumn(
        "entity_name", F.upper("entity_name")
    )
    counts_by_type = (
        with_link_count(normalized, links)
        .groupBy(*ENTITY_KEY)
        .agg(F.sum("link_count").alias("link_count"))
    )
    name_window = Window.partitionBy("entity_name")
    type_stats = counts_by_type.withColumns(
        {
            "type_count": F.count("*").over(name_window),
            "link_share": F.try_divide(
                "link_count", F.sum("link_count").over(name_window)
            ),
            "main_type": F.first("entity_type_id").over(
                name_window.orderBy(F.desc("link_count"), "entity_type_id")
            ),
        }
    )
    return type_stats.filter("type_count > 1")


def _compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from each name to every reachable name, in O(log(depth)) iterations."""
    paths = materialize(edges.withColumn("hops", F.lit(1)))
    max_hops = 1
    # Path doubling: any shortest path longer than max_hops starts with a shortest path of exactly that length.
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        suffix_paths = paths.select(
            F.col("entity_name").alias("via"), "target_name", "hops"
        )
        extended_paths = frontier.select(
            "entity_name", F.col("target_name").alias("via")
        ).join(suffix_paths, "via")
        candidate_paths = paths.unionByName(
            extended_paths.select(
                "entity_name", "target_name", (F.col("hops") + max_hops).alias("hops")
            )
        )
        paths = materialize(
            candidate_paths.groupBy("entity_name", "target_name").agg(
                F.min("hops").alias("hops")
            )
        )
        max_hops *= 2
    return paths


def resolve_synonym_chains(
    rules: Rules, entity: DataFrame, links: DataFrame
) -> DataFrame:
    """Resolve each synonym transitively to its terminal names, and flag synonyms that are part of a cycle."""
    edges = rules.synonyms.filter("entity_name != target_name").distinct()
    paths = _compute_shortest_paths(edges)
    synonyms = paths.groupBy("entity_name").agg(
        F.expr("bool_or(entity_name = target_name)").alias("on_cycle")
    )
    terminal_paths = paths.join(
        edges.select(F.col("entity_name").alias("target_name")),
        "target_name",
        "left_anti",
    )
    name_stats = _aggregate_by_name(
        edges.select("entity_name"), entity, links
    ).withColumnRenamed("name", "entity_name")
    joined = synonyms.join(terminal_paths, "entity_name", "left").join(
        name_stats, "entity_name", "left"
    )
    return joined.fillna(0, ["link_count"]).select(
        F.col("entity_name").alias("synonym_name"),
        F.col("target_name").alias("final_name"),
        "hops",
        "on_cycle",
        "link_count",
    )


def find_duplicate_entities(entity: DataFrame) -> DataFrame:
    """Map each duplicate entity (same type and case-insensitive name) to ``survivor_id``, its group's lowest id."""
    normalized = entity.dropna(subset=ENTITY_KEY).withColumn(
        "entity_name", F.upper("entity_name")
    )
    groups = normalized.groupBy(*ENTITY_KEY).agg(
        F.min("entity_id").alias("survivor_id"), F.count("*").alias("copies")
    )
    duplicates = normalized.join(materialize(groups.filter("copies > 1")), ENTITY_KEY)
    return duplicates.filter("entity_id != survivor_id").select(
        "entity_id", "survivor_id"
    )


def reassign_links(links: DataFrame, merges: DataFrame) -> DataFrame:
    """Reassign merged entities' links to the surviving entity and deduplicate them, keeping the earliest timestamp.

    Only links of merged and surviving entities are re-aggregated; all others pass through unchanged.
    """
    survivors = merges.select(
        F.col("survivor_id").alias("entity_id"), "survivor_id"
    ).distinct()
    id_mapping = materialize(
        merges.select("entity_id", "survivor_id").unionByName(survivors)
    )
    non_key_aggs = (
        F.min(column).alias(column)
        for column in links.columns
        if column not in LINK_KEY
    )
    reassigned = broadcast_or_salted_join(links, id_mapping, "entity_id").groupBy(
        "news_id", F.col("survivor_id").alias("entity_id")
    )
    return (
        broadcast_or_salted_join(links, id_mapping, "entity_id", "left_anti")
        .unionByName(reassigned.agg(*non_key_aggs))
        .select(*links.columns)
    )
