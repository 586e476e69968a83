"""Derive the entities, news items and links to insert from staged data.

Row-level transformations pass extra input columns through, so backfills and reconciliation
apply exactly the same rules as the regular load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.functions.dates import DEFAULT_ZONE, local_date
from mentionmill.operators.partitioning import (
    anti_join_history,
    broadcast_or_salted_join,
    semi_join_history,
)
from mentionmill.operators.rules import Rules
from mentionmill.sources.scratch import materialize

MAX_NAME_LENGTH = 50

ENTITY_KEY = ["entity_name", "entity_type_id"]
NEWS_KEY = ["news_date", "news_src_id", "news_external_uid"]
LINK_KEY = ["news_id", "entity_id"]


def with_entity_key(stage: DataFrame) -> DataFrame:
    """Replace the staged name and type with an upper-cased ``entity_name`` and ``entity_type_id``."""
    key_columns = {
        "entity_name": F.upper("entity_nm"),
        "entity_type_id": F.col("entity_type"),
    }
    return stage.withColumns(key_columns).drop("entity_nm", "entity_type")


def get_staged_names(stage: DataFrame, *extra_columns: str) -> DataFrame:
    """Return staged names within the length limit, deduplicated by raw spelling, type and ``extra_columns``.

    The result is materialized; otherwise Spark would push downstream filters down to every staged row
    and upper-case its name once per filter.
    """
    raw_names = stage.filter(F.length("entity_nm") <= MAX_NAME_LENGTH).select(
        "entity_nm", "entity_type", *extra_columns
    )
    return materialize(with_entity_key(raw_names.distinct()))


def filter_unknown_names(
    names: DataFrame, entity: DataFrame, rules: Rules
) -> DataFrame:
    """Keep names with a known type that are not exceptions, synonyms or existing entities (case-insensitive)."""
    new_names = anti_join_history(
        names, entity.withColumn("entity_name", F.upper("entity_name")), ENTITY_KEY
    )
    new_names = broadcast_or_salted_join(
        new_names,
        rules.entity_types.select("entity_type_id"),
        "entity_type_id",
        "left_semi",
    )
    new_names = broadcast_or_salted_join(
        new_names, rules.synonyms.select("entity_name"), "entity_name", "left_anti"
    )
    return exclude_exceptions(new_names, rules)


def find_new_entities(stage: DataFrame, entity: DataFrame, rules: Rules) -> DataFrame:
    """Return the new (entity_name, entity_type_id) pairs in the staged data."""
    return (
        filter_unknown_names(get_staged_names(stage), entity, rules)
        .select(*ENTITY_KEY)
        .distinct()
    )


def filter_valid_news(
    stage: DataFrame, rules: Rules, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Keep rows with a timestamp and a known source.

    Derives ``news_date`` in ``time_zone`` and renames columns to match the news table.
    """
    dated = stage.filter(F.col("news_datetime").isNotNull()).withColumn(
        "news_date", local_date("news_datetime", time_zone)
    )
    renamed = dated.withColumnsRenamed(
        {"news_src": "news_src_id", "news_uid": "news_external_uid"}
    )
    return broadcast_or_salted_join(
        renamed, rules.sources.select("news_src_id"), "news_src_id", "left_semi"
    )


def find_new_news(
    stage: DataFrame, news: DataFrame, rules: Rules, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the distinct staged (date, source, uid) rows whose uid does not exist under any date or source.

    A null uid never matches, so it is inserted by every load that stages it.
    """
    candidates = materialize(
        filter_valid_news(stage, rules, time_zone).select(*NEWS_KEY).distinct()
    )
    return anti_join_history(candidates, news, ["news_external_uid"]).select(*NEWS_KEY)


def exclude_exceptions(mentions: DataFrame, rules: Rules) -> DataFrame:
    """Drop mentions that match an exception rule. At load time, both the name and the type must match."""
    # Avoid an anti join: Spark would push it below a distinct and upper-case the name of every staged row.
    flagged = broadcast_or_salted_join(
        mentions,
        rules.exceptions.withColumn("is_blocked", F.lit(True)),
        ENTITY_KEY,
        "left",
    )
    return flagged.filter(F.col("is_blocked").isNull()).drop("is_blocked")


def resolve_synonyms(mentions: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per mention and ``target_name``, following one synonym hop or defaulting to its own name."""
    joined = broadcast_or_salted_join(
        mentions, rules.synonyms.distinct(), "entity_name", "left"
    )
    return joined.withColumns(
        {
            "is_synonym": F.col("target_name").isNotNull(),
            "target_name": F.coalesce("target_name", "entity_name"),
        }
    )


def to_target_lookup(entity: DataFrame) -> DataFrame:
    """Key entities by ``target_name`` to join with ``resolve_synonyms`` output. Stored names are not normalized."""
    return entity.withColumnRenamed("entity_name", "target_name").drop("load_time")


def link_mentions(
    mentions: DataFrame, news: DataFrame, entity: DataFrame, rules: Rules
) -> DataFrame:
    """Join each (news_uid, entity_nm, entity_type) row to all news with its uid and all entities it resolves to."""
    resolved = resolve_synonyms(
        exclude_exceptions(with_entity_key(mentions.dropna()), rules), rules
    )
    resolved = materialize(
        resolved.withColumnRenamed("news_uid", "news_external_uid").drop("entity_name")
    )
    news_join_keys = ["news_external_uid"]
    entity_join_keys = ["target_name", "entity_type_id"]
    entity_mentions = resolved.join(
        semi_join_history(to_target_lookup(entity), resolved, entity_join_keys),
        entity_join_keys,
    )
    return entity_mentions.join(
        semi_join_history(news.drop("load_time"), resolved, news_join_keys),
        news_join_keys,
    )


def build_staged_links(
    stage: DataFrame, news: DataFrame, entity: DataFrame, rules: Rules
) -> DataFrame:
    """Build (news_id, entity_id, news_date) links from staged data whose news and entities are already loaded."""
    mentions = stage.select("news_uid", "entity_nm", "entity_type").distinct()
    return (
        link_mentions(mentions, news, entity, rules)
        .select(*LINK_KEY, "news_date")
        .distinct()
    )


def with_news_date(links: DataFrame, news: DataFrame) -> DataFrame:
    """Add ``news_date`` to each link, or null if its news item is missing."""
    return links.join(
        news.groupBy("news_id").agg(F.min("news_date").alias("news_date")),
        "news_id",
        "left",
    )


def denormalize_links(
    links: DataFrame, news: DataFrame, entity: DataFrame, *extra_columns: str
) -> DataFrame:
    """Replace each link's ids with natural keys: the news date, source and uid, and the entity name and type."""
    news = semi_join_history(news, links, ["news_id"])
    denormalized = (
        links.select(*LINK_KEY, *extra_columns)
        .join(news, "news_id")
        .join(entity, "entity_id")
    )
    return denormalized.select(*NEWS_KEY, *ENTITY_KEY, *extra_columns)
