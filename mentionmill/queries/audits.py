"""Data quality audits of an export's tables and curated rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmill.operators import curation, quality
from mentionmill.operators.rules import Rules
from mentionmill.plans.marts import REFRESH_LOOKBACK
from mentionmill.plans.warehouse import read_model
from mentionmill.sources.export import Export
from mentionmill.tables import ENTITY, EXCEPTIONS, LINKS, NEWS, STAGE, SYNONYMS

CONSTRAINT_VIOLATIONS_SQL = """
WITH checked (table_name, duplicate_key, null_value, too_long, missing_parent) AS (
    SELECT 'news', count(*) OVER (PARTITION BY news_id) > 1,
           news_id IS NULL OR news_date IS NULL OR load_time IS NULL OR news_src_id IS NULL,
           length(news_src_id) > 3, news_src_id NOT IN (SELECT news_src_id FROM ref_news_src)
    FROM news UNION ALL
    SELECT 'entity', count(*) OVER (PARTITION BY entity_id) > 1, entity_id IS NULL OR load_time IS NULL,
           length(entity_name) > 50 OR length(entity_type_id) > 3,
           entity_type_id NOT IN (SELECT entity_type_id FROM ref_entity_type)
    FROM entity UNION ALL
    SELECT 'news_x_entity', count(*) OVER (PARTITION BY news_id, entity_id) > 1,
           news_id IS NULL OR entity_id IS NULL OR load_time IS NULL, false,
           news_id NOT IN (SELECT news_id FROM news) OR entity_id NOT IN (SELECT entity_id FROM entity)
    FROM news_x_entity UNION ALL
    SELECT 'ref_synonyms', count(*) OVER (PARTITION BY synonym_nm, entity_nm) > 1,
           synonym_nm IS NULL OR entity_nm IS NULL OR load_time IS NULL,
           length(synonym_nm) > 50 OR length(entity_nm) > 50, false
    FROM ref_synonyms UNION ALL
    SELECT 'ref_exceptions', count(*) OVER (PARTITION BY entity_name) > 1, entity_name IS NULL OR load_time IS NULL,
           length(entity_name) > 50 OR length(entity_type_id) > 3, false
    FROM ref_exceptions UNION ALL
    SELECT 'ref_news_src', count(*) OVER (PARTITION BY news_src_id) > 1, news_src_id IS NULL OR news_src_name IS NULL,
           length(news_src_id) > 3 OR length(news_src_name) > 25, false
    FROM ref_news_src UNION ALL
    SELECT 'ref_entity_type', count(*) OVER (PARTITION BY entity_type_id) > 1,
           entity_type_id IS NULL OR entity_type_name IS NULL,
           length(entity_type_id) > 3 OR length(entity_type_name) > 20, false
    FROM ref_entity_type
)
SELECT table_name, check_name, count(*) AS row_count, count(*) FILTER (fails) AS violations
FROM checked UNPIVOT INCLUDE NULLS (fails FOR check_name IN (duplicate_key, null_value, too_long, missing_parent))
GROUP BY 1, 2
"""


def constraint_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count primary key, foreign key, not-null and length violations for each table."""
    return quality.audit_constraints(Export(spark, sf_dir))


ORPHANS_SQL = """
SELECT 'link_without_news' AS problem, news_id, entity_id, load_time FROM news_x_entity ANTI JOIN news USING (news_id)
UNION ALL
SELECT 'link_without_entity', news_id, entity_id, load_time FROM news_x_entity ANTI JOIN entity USING (entity_id)
UNION ALL SELECT 'news_without_link', news_id, NULL, load_time FROM news ANTI JOIN news_x_entity USING (news_id)
UNION ALL SELECT 'entity_without_link', NULL, entity_id, load_time FROM entity ANTI JOIN news_x_entity USING (entity_id)
"""


def orphan_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find links that reference a missing news item or entity, and news items and entities without links."""
    return quality.orphans(*read_model(Export(spark, sf_dir)))


DUPLICATE_NEWS_SQL = """
SELECT news_external_uid, count(DISTINCT news_id) AS news_count, count(DISTINCT news_src_id) AS source_count,
       count(DISTINCT news_date) AS date_count, min(news_id) AS first_news_id, count(entity_id) AS link_count,
       count(entity_id) - count(DISTINCT entity_id) AS surplus_links
FROM news LEFT JOIN news_x_entity USING (news_id)
WHERE news_external_uid IS NOT NULL
GROUP BY 1 HAVING news_count > 1
"""


def duplicate_news_uids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate news by external UID and count the resulting redundant links."""
    export = Export(spark, sf_dir)
    return quality.duplicate_news(export.read(NEWS), export.read(LINKS))


MISSED_LINKS_SQL = """
SELECT news_date, news_src_id, count(*) AS link_count, count(*) FILTER (delay > 2) AS missed_links,
       count(DISTINCT news_id) FILTER (delay > 2) AS missed_news, max(delay)::INT AS max_delay_days,
       missed_links / link_count AS missed_share
FROM (SELECT news.*, link.load_time::DATE - news_date AS delay FROM news_x_entity link JOIN news USING (news_id))
GROUP BY 1, 2 HAVING missed_links > 0
"""


def uncounted_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dates that need a backfill because late-arriving links missed the refresh lookback window."""
    export = Export(spark, sf_dir)
    return quality.missed_links(export.read(NEWS), export.read(LINKS), REFRESH_LOOKBACK)


STORED_NAMES_SQL = """
SELECT entity_name AS name, count(DISTINCT entity_id) AS entities, count(news_id) AS links
FROM entity LEFT JOIN news_x_entity USING (entity_id) GROUP BY 1
"""

SYNONYM_AUDIT_SQL = f"""
WITH stored AS ({STORED_NAMES_SQL}),
rules AS (SELECT synonym_nm, entity_nm, upper(synonym_nm) AS origin, upper(entity_nm) AS target FROM ref_synonyms)
SELECT synonym_nm, entity_nm, ifnull(a.entities, 0) AS synonym_entities, ifnull(b.entities, 0) AS target_entities,
       ifnull(a.links, 0) AS link_count, origin = target AS is_self,
       origin != target AND target IN (SELECT origin FROM rules) AS is_chained,
       count(*) OVER (PARTITION BY origin, target) > 1 AS is_doubled,
       count(DISTINCT target) OVER (PARTITION BY origin) > 1 AS is_ambiguous
FROM rules LEFT JOIN stored a ON a.name = origin LEFT JOIN stored b ON b.name = target
"""


def synonym_rule_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the entities each synonym rule matches and flag chained, duplicate or ambiguous rules."""
    export = Export(spark, sf_dir)
    return curation.audit_synonyms(
        export.read(SYNONYMS), export.read(ENTITY), export.read(LINKS)
    )


EXCEPTION_EFFECTS_SQL = f"""
SELECT entity_name, entity_type_id, count(*) FILTER (entity_type = entity_type_id) AS blocked_rows,
       count(entity_nm) - blocked_rows AS passed_rows,
       ifnull(max(entities), 0) AS hidden_entities, ifnull(max(links), 0) AS hidden_links
FROM ref_exceptions
LEFT JOIN ({STORED_NAMES_SQL}) ON name = upper(entity_name)
LEFT JOIN stg_news ON upper(entity_nm) = upper(entity_name)
GROUP BY 1, 2
"""


def exception_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows each exception rule filters out at load time and excludes from the marts."""
    export = Export(spark, sf_dir)
    return curation.audit_exceptions(
        *(export.read(table) for table in (EXCEPTIONS, STAGE, ENTITY, LINKS))
    )


SYNONYM_CHAINS_SQL = f"""
WITH RECURSIVE arrows AS (
    SELECT DISTINCT upper(synonym_nm) AS origin, upper(entity_nm) AS target FROM ref_synonyms WHERE origin != target
), walks AS (
    SELECT origin, target, 1 AS hops FROM arrows
    UNION
    SELECT walks.origin, arrows.target, hops + 1 FROM walks JOIN arrows ON arrows.origin = walks.target
    WHERE hops < (SELECT count(*) FROM arrows)
), finals AS (
    SELECT origin, target, min(hops) AS hops FROM walks WHERE target NOT IN (SELECT origin FROM arrows) GROUP BY 1, 2
)
SELECT origin AS synonym_name, target AS final_name, hops, on_cycle, ifnull(links, 0) AS link_count
FROM (SELECT origin, bool_or(origin = target) AS on_cycle FROM walks GROUP BY 1)
LEFT JOIN finals USING (origin) LEFT JOIN ({STORED_NAMES_SQL}) ON name = origin
"""


def synonym_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve synonyms transitively to their final targets and flag cycles."""
    export = Export(spark, sf_dir)
    return curation.resolve_synonym_chains(
        Rules(export), export.read(ENTITY), export.read(LINKS)
    )


TYPE_CONFLICTS_SQL = """
SELECT *, count(*) OVER name AS type_count, link_count / nullif(sum(link_count) OVER name, 0) AS link_share,
       arg_min(entity_type_id, (-link_count, entity_type_id)) OVER name AS main_type
FROM (
    SELECT upper(entity_name) AS entity_name, entity_type_id, count(news_id) AS link_count
    FROM entity LEFT JOIN news_x_entity USING (entity_id)
    WHERE entity_name IS NOT NULL AND entity_type_id IS NOT NULL GROUP BY 1, 2
)
WINDOW name AS (PARTITION BY entity_name)
QUALIFY type_count > 1
"""


def entity_type_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find names stored under multiple entity types and identify the type with the most links."""
    export = Export(spark, sf_dir)
    return curation.find_type_conflicts(export.read(ENTITY), export.read(LINKS))
