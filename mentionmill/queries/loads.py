"""Queries that load an export's staging table into the entity, news and link tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.operators.conform import denormalize_links
from mentionmill.plans import loading
from mentionmill.plans.warehouse import (
    WAREHOUSE_TABLES,
    Warehouse,
    set_up_warehouse,
    create_sandbox_warehouse,
)
from mentionmill.sources.export import Export
from mentionmill.sources.scratch import new_scratch_path
from mentionmill.tables import (
    CURATED_TABLES,
    ENTITY,
    LINKS,
    MODEL_TABLES,
    NEWS,
    STAGE,
    Table,
)


def _create_staged_warehouse(
    spark: SparkSession, sf_dir: str, *tables: Table
) -> Warehouse:
    return create_sandbox_warehouse(
        Export(spark, sf_dir), (*CURATED_TABLES, STAGE, *tables)
    )


TABLE_SIZES_SQL = """
SELECT 'stg_news' AS table_name, count(*) AS row_count FROM stg_news
UNION ALL SELECT 'news', count(*) FROM news
UNION ALL SELECT 'entity', count(*) FROM entity
UNION ALL SELECT 'news_x_entity', count(*) FROM news_x_entity
UNION ALL SELECT 'ref_synonyms', count(*) FROM ref_synonyms
UNION ALL SELECT 'ref_exceptions', count(*) FROM ref_exceptions
UNION ALL SELECT 'ref_news_src', count(*) FROM ref_news_src
UNION ALL SELECT 'ref_entity_type', count(*) FROM ref_entity_type
UNION ALL SELECT 'dm_mentions', 0
UNION ALL SELECT 'dm_mentions_stat', 0
"""


def warehouse_setup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set up a warehouse from the export twice to demonstrate idempotency, and return each table's row count."""
    export = Export(spark, sf_dir)
    folder = new_scratch_path(spark, "warehouse")
    set_up_warehouse(spark, folder, export)
    warehouse = set_up_warehouse(spark, folder, export)
    row_counts = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in WAREHOUSE_TABLES
    )
    return reduce(DataFrame.unionByName, row_counts)


NEW_ENTITIES_SQL = """
SELECT upper(staged.entity_nm) AS entity_name, kind.entity_type_id
FROM stg_news staged
JOIN ref_entity_type kind ON kind.entity_type_id = staged.entity_type
ANTI JOIN ref_synonyms rule ON upper(rule.synonym_nm) = upper(staged.entity_nm)
WHERE length(staged.entity_nm) <= 50
EXCEPT SELECT upper(entity_name), entity_type_id FROM ref_exceptions
EXCEPT SELECT upper(entity_name), entity_type_id FROM entity
"""


def entity_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load new entities from staging and return them with their generated IDs."""
    return loading.load_entities(_create_staged_warehouse(spark, sf_dir, ENTITY)).drop(
        "load_time"
    )


NEW_NEWS_SQL = """
SELECT news_datetime::DATE AS news_date, news_src AS news_src_id, news_uid AS news_external_uid
FROM stg_news
SEMI JOIN ref_news_src ON news_src_id = news_src
ANTI JOIN news ON news.news_external_uid = news_uid
WHERE news_datetime IS NOT NULL
GROUP BY ALL
"""


def news_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load new news items from staging and return them with their generated IDs."""
    return loading.load_news(_create_staged_warehouse(spark, sf_dir, NEWS)).drop(
        "load_time"
    )


# CTEs for the post-load state. Inserted rows get IDs offset by 2^62.
AFTER_LOAD_SQL = f"""
loaded_entity AS MATERIALIZED (
    SELECT entity_id, entity_name, entity_type_id FROM entity
    UNION ALL SELECT (1::BIGINT << 62) + row_number() OVER (), * FROM ({NEW_ENTITIES_SQL})
), loaded_news AS MATERIALIZED (
    SELECT news_id, news_date, news_src_id, news_external_uid FROM news
    UNION ALL SELECT (1::BIGINT << 62) + row_number() OVER (), * FROM ({NEW_NEWS_SQL})
), staged AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, stg_news.*, blocked.name IS NOT NULL AS is_excepted
    FROM stg_news
    LEFT JOIN (SELECT DISTINCT upper(entity_name) AS name, entity_type_id AS kind FROM ref_exceptions) blocked
        ON blocked.name = upper(entity_nm) AND blocked.kind = entity_type
), resolved AS (
    SELECT row_no, load_date, news_uid AS news_external_uid, entity_type AS entity_type_id,
           upper(ifnull(rule.entity_nm, staged.entity_nm)) AS entity_name
    FROM staged LEFT JOIN ref_synonyms rule ON upper(rule.synonym_nm) = upper(staged.entity_nm)
    WHERE NOT is_excepted
), paired AS (
    FROM resolved JOIN loaded_news USING (news_external_uid) JOIN loaded_entity USING (entity_name, entity_type_id)
)
"""

NEW_LINKS_SQL = f"""
WITH {AFTER_LOAD_SQL}
SELECT DISTINCT ON (news_id, entity_id) news_date, news_src_id, news_external_uid, entity_name, entity_type_id
FROM paired ANTI JOIN news_x_entity USING (news_id, entity_id)
"""


def link_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the staging table and return the new links with their news and entity attributes."""
    warehouse = _create_staged_warehouse(spark, sf_dir, *MODEL_TABLES)
    new_links = loading.load_stage(warehouse)
    return denormalize_links(new_links, warehouse.read(NEWS), warehouse.read(ENTITY))


def scheduled_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the staging table as scheduled two-hourly loads and return each new link with its run."""
    return loading.catch_up(_create_staged_warehouse(spark, sf_dir, *MODEL_TABLES))


MERGED_LINKS_SQL = """
WITH survivors AS (
    SELECT entity_id, min(entity_id) OVER (PARTITION BY upper(entity_name), entity_type_id) AS survivor_id
    FROM entity WHERE entity_name IS NOT NULL AND entity_type_id IS NOT NULL
)
SELECT news_id, coalesce(survivor_id, entity_id) AS entity_id, min(load_time) AS load_time
FROM news_x_entity LEFT JOIN survivors USING (entity_id)
GROUP BY 1, 2
"""


def entity_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate entities by name and type, and return all links after the merge."""
    warehouse = create_sandbox_warehouse(Export(spark, sf_dir), (ENTITY, LINKS))
    loading.merge_doubled_entities(warehouse)
    return warehouse.read(LINKS)
