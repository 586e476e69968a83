"""Queries that profile an export's staging table and preview the result of loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmill.operators import stage
from mentionmill.operators.rules import Rules
from mentionmill.plans.loading import validate_stage
from mentionmill.plans.warehouse import read_model, create_sandbox_warehouse
from mentionmill.queries.loads import AFTER_LOAD_SQL
from mentionmill.sources.export import Export
from mentionmill.tables import ENTITY, ENTITY_TYPES, SOURCES, STAGE

LATEST_STAGE_ROWS_SQL = """
SELECT news_uid, entity_nm, entity_type, news_datetime, news_src, load_date, count(*) OVER mention AS copies
FROM stg_news
WINDOW mention AS (PARTITION BY news_uid, entity_nm, entity_type)
QUALIFY 1 = row_number() OVER (
    mention ORDER BY news_datetime DESC NULLS FIRST, news_src DESC NULLS LAST, load_date DESC NULLS LAST
)
"""


def stage_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest staged row for each news UID, entity name and type."""
    return stage.get_latest_rows(Export(spark, sf_dir).read(STAGE))


RESOLVED_NAMES_SQL = """
SELECT DISTINCT staged_name, ifnull(upper(rule.entity_nm), staged_name) AS resolved_name,
       rule.entity_nm IS NOT NULL AS is_synonym, stage_rows, news_count
FROM (
    SELECT upper(entity_nm) AS staged_name, count(*) AS stage_rows, count(DISTINCT news_uid) AS news_count
    FROM stg_news WHERE entity_nm IS NOT NULL GROUP BY 1
) LEFT JOIN ref_synonyms rule ON upper(synonym_nm) = staged_name
"""


def synonym_resolve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each staged name to its target names using the synonym rules."""
    export = Export(spark, sf_dir)
    return stage.resolve_staged_names(export.read(STAGE), Rules(export))


LOCAL_DAY_COUNTS_SQL = """
SELECT local_date, news_src, count(DISTINCT news_uid) AS news_count,
       count(DISTINCT news_uid) FILTER (local_date != timezone('UTC', news_datetime)::DATE) AS shifted_count
FROM (SELECT *, timezone('Europe/Moscow', news_datetime)::DATE AS local_date FROM stg_news)
WHERE news_datetime IS NOT NULL AND news_src IS NOT NULL AND news_uid IS NOT NULL
GROUP BY 1, 2
"""


def local_day_counts(
    spark: SparkSession, sf_dir: str, zone: str = "Europe/Moscow"
) -> DataFrame:
    """Count staged news by source and local date in ``zone``, including how many have a different UTC date."""
    return stage.count_news_per_local_day(Export(spark, sf_dir).read(STAGE), zone)


STAGE_VIOLATIONS_SQL = """
SELECT *, count(*) AS copies FROM (
    SELECT *, unnest([
        if(news_datetime IS NULL, 'null_datetime', NULL), if(news_src IS NULL, 'null_source', NULL),
        if(news_uid IS NULL, 'null_uid', NULL), if(entity_nm IS NULL, 'null_name', NULL),
        if(entity_type IS NULL, 'null_type', NULL),
        if(news_src NOT IN (SELECT news_src_id FROM ref_news_src), 'unknown_source', NULL),
        if(entity_type NOT IN (SELECT entity_type_id FROM ref_entity_type), 'unknown_type', NULL),
        if(length(entity_nm) > 50, 'long_name', NULL), if(length(news_uid) > 255, 'long_uid', NULL)
    ]) AS violation
    FROM stg_news
)
WHERE violation IS NOT NULL
GROUP BY ALL
"""


def stage_validation(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Return invalid staged rows, once per violated constraint."""
    return validate_stage(
        create_sandbox_warehouse(Export(spark, sf_dir), (STAGE, SOURCES, ENTITY_TYPES)),
        strict,
    )


UNRESOLVED_SYNONYMS_SQL = f"""
WITH {AFTER_LOAD_SQL}, targets AS (
    SELECT upper(rule.synonym_nm) AS synonym_name, upper(rule.entity_nm) AS target_name, entity_type,
           count(DISTINCT news_uid) AS news_count, count(entity_id) = 0 AS is_missing
    FROM staged
    JOIN ref_synonyms rule ON upper(rule.synonym_nm) = upper(staged.entity_nm)
    LEFT JOIN loaded_entity ON entity_name = upper(rule.entity_nm) AND entity_type_id = entity_type
    WHERE news_uid IS NOT NULL AND entity_type IS NOT NULL AND NOT is_excepted
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE is_missing, bool_and(is_missing) OVER (PARTITION BY synonym_name, entity_type) AS wholly_lost
FROM targets QUALIFY is_missing
"""


def lost_synonym_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find staged synonyms that a load would drop because no target entity of the same type exists."""
    export = Export(spark, sf_dir)
    return stage.find_unresolved_synonyms(
        export.read(STAGE), export.read(ENTITY), Rules(export)
    )


LOAD_OUTCOMES_SQL = f"""
WITH {AFTER_LOAD_SQL}, linked AS (
    SELECT row_no, bool_and(stored.load_time IS NOT NULL) AS all_stored
    FROM paired LEFT JOIN news_x_entity stored USING (news_id, entity_id) GROUP BY 1
)
SELECT news_src,
       CASE WHEN news_uid IS NULL OR entity_nm IS NULL OR entity_type IS NULL THEN 'incomplete'
            WHEN is_excepted THEN 'excepted'
            WHEN NOT EXISTS (FROM loaded_news WHERE news_external_uid = news_uid) THEN 'no_news'
            WHEN all_stored IS NULL THEN 'no_entity'
            WHEN all_stored THEN 'already_linked'
            ELSE 'newly_linked' END AS outcome,
       count(*) AS stage_rows, count(DISTINCT news_uid) AS news_count
FROM staged LEFT JOIN linked USING (row_no)
GROUP BY 1, 2
"""


def stage_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all staged rows by source and load outcome."""
    export = Export(spark, sf_dir)
    return stage.compute_load_outcomes(
        export.read(STAGE), *read_model(export), Rules(export)
    )
