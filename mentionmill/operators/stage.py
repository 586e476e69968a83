"""Staging table diagnostics: profile its contents and preview the outcome of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.functions.dates import local_date, utc_date
from mentionmill.operators import conform
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    prepare_for_skew_join,
)
from mentionmill.operators.rules import Rules
from mentionmill.session import run_concurrently
from mentionmill.sources.scratch import materialize

TARGET_KEY = ["target_name", "entity_type_id"]


def get_latest_rows(stage: DataFrame) -> DataFrame:
    """Return the latest row and the row count for each uid, name and type. A null timestamp sorts as latest."""
    dedup_keys = ["news_uid", "entity_nm", "entity_type"]
    sort_struct = F.struct(
        F.col("news_datetime").isNull().alias("undated"),
        "news_datetime",
        "news_src",
        "load_date",
    )
    latest = stage.groupBy(*dedup_keys).agg(
        F.max(sort_struct).alias("latest"), F.count("*").alias("copies")
    )
    return latest.select(
        *dedup_keys,
        "latest.news_datetime",
        "latest.news_src",
        "latest.load_date",
        "copies",
    )


def resolve_staged_names(stage: DataFrame, rules: Rules) -> DataFrame:
    """Return each staged name with the canonical names it resolves to and its row and news counts."""
    name_counts = (
        conform.with_entity_key(stage.filter(F.col("entity_nm").isNotNull()))
        .groupBy("entity_name")
        .agg(
            F.count("*").alias("stage_rows"),
            F.count_distinct("news_uid").alias("news_count"),
        )
    )
    return conform.resolve_synonyms(name_counts, rules).select(
        F.col("entity_name").alias("staged_name"),
        F.col("target_name").alias("resolved_name"),
        "is_synonym",
        "stage_rows",
        "news_count",
    )


def count_news_per_local_day(stage: DataFrame, zone: str) -> DataFrame:
    """Count staged news per source and local date in ``zone``, along with how many have a different UTC date."""
    with_local_date = stage.dropna(
        subset=["news_datetime", "news_src", "news_uid"]
    ).withColumn("local_date", local_date("news_datetime", zone))
    news = with_local_date.groupBy("local_date", "news_src", "news_uid").agg(
        F.bool_or(utc_date("news_datetime") != F.col("local_date")).alias("shifted")
    )
    return news.groupBy("local_date", "news_src").agg(
        F.count("*").alias("news_count"), F.count_if("shifted").alias("shifted_count")
    )


def _count_targets_after_load(
    stage: DataFrame, entity: DataFrame, rules: Rules
) -> DataFrame:
    """Count the ``entities`` that would exist for each name and type after a load."""
    entity_keys = entity.select(*conform.ENTITY_KEY).unionByName(
        conform.find_new_entities(stage, entity, rules)
    )
    return materialize(
        entity_keys.toDF(*TARGET_KEY)
        .groupBy(*TARGET_KEY)
        .agg(F.count("*").alias("entities"))
    )


def find_unresolved_synonyms(
    stage: DataFrame, entity: DataFrame, rules: Rules
) -> DataFrame:
    """Find staged synonyms whose links a load would drop because a target would not exist for their type."""
    deduplicated = stage.select("news_uid", "entity_nm", "entity_type").distinct()
    staged = materialize(
        deduplicated.withColumns(
            {
                "entity_name": F.upper("entity_nm"),
                "entity_type_id": F.col("entity_type"),
            }
        )
    )
    synonyms = broadcast_or_salted_join(
        conform.exclude_exceptions(staged.dropna(), rules),
        rules.synonyms,
        "entity_name",
        "left_semi",
    )
    synonym_counts = synonyms.groupBy(*conform.ENTITY_KEY).agg(
        F.count_distinct("news_uid").alias("news_count")
    )
    with_targets = conform.resolve_synonyms(synonym_counts, rules).join(
        _count_targets_after_load(staged, entity, rules), TARGET_KEY, "left"
    )
    no_target_exists = (
        F.count("entities").over(Window.partitionBy(*conform.ENTITY_KEY)) == 0
    )
    unresolved = with_targets.withColumn("wholly_lost", no_target_exists).filter(
        F.col("entities").isNull()
    )
    return unresolved.selectExpr(
        "entity_name AS synonym_name",
        "target_name",
        "entity_type_id AS entity_type",
        "news_count",
        "wholly_lost",
    )


def compute_load_outcomes(
    stage: DataFrame, news: DataFrame, entity: DataFrame, links: DataFrame, rules: Rules
) -> DataFrame:
    """Dry-run a load and count all staged rows by source and outcome. No tables are modified.

    Each row's news-entity pairs are counted rather than enumerated, since a heavily duplicated uid would fan out.
    """
    uid_col = "news_external_uid"
    raw_name_counts = stage.groupBy(
        "news_src", F.col("news_uid").alias(uid_col), "entity_nm", "entity_type"
    ).count()
    staged, target_counts, new_news = run_concurrently(
        stage.sparkSession,
        lambda: materialize(
            conform.with_entity_key(
                raw_name_counts.withColumn("spelling", F.col("entity_nm"))
            )
        ),
        lambda: _count_targets_after_load(stage, entity, rules),
        lambda: conform.find_new_news(stage, news, rules),
    )
    existing_news = news.join(
        prepare_for_skew_join(staged.select(uid_col).distinct()), uid_col, "left_semi"
    )
    news_counts = (
        existing_news.select(uid_col)
        .union(new_news.select(uid_col))
        .groupBy(uid_col)
        .agg(F.count("*").alias("news"))
    )
    existing_link_counts = (
        links.join(existing_news.select("news_id", uid_col), "news_id")
        .join(conform.to_target_lookup(entity), "entity_id")
        .groupBy(uid_col, *TARGET_KEY)
        .agg(F.count("*").alias("stored_pairs"))
    )
    news_counts, existing_link_counts = run_concurrently(
        stage.sparkSession,
        lambda: materialize(news_counts),
        lambda: materialize(existing_link_counts),
    )
    exceptions = rules.exceptions.distinct().withColumn("is_excepted", F.lit(True))
    outcome = (
        F.when(
            F.expr(
                f"{uid_col} IS NULL OR entity_name IS NULL OR entity_type_id IS NULL"
            ),
            "incomplete",
        )
        .when(F.bool_or("is_excepted"), "excepted")
        .when(F.count("news") == 0, "no_news")
        .when(F.count("entities") == 0, "no_entity")
        .when(
            F.sum("stored_pairs") == F.sum(F.col("news") * F.col("entities")),
            "already_linked",
        )
        .otherwise("newly_linked")
    )
    classified = (
        conform.resolve_synonyms(
            broadcast_or_salted_join(staged, exceptions, conform.ENTITY_KEY, "left"),
            rules,
        )
        .join(news_counts, uid_col, "left")
        .join(target_counts, TARGET_KEY, "left")
        .join(existing_link_counts, [uid_col, *TARGET_KEY], "left")
        .groupBy(*staged.columns)
        .agg(outcome.alias("outcome"))
    )
    return classified.groupBy("news_src", "outcome").agg(
        F.sum("count").alias("stage_rows"),
        F.count_distinct(uid_col).alias("news_count"),
    )
