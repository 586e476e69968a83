"""Mart builds, reports and end-to-end pipeline runs over an export."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from mentionmill.operators import daily_counts, statistics
from mentionmill.operators.reports import with_entity_name
from mentionmill.operators.rules import Rules
from mentionmill.operators.tagging import gazetteer_tagger
from mentionmill.plans import marts, processing
from mentionmill.plans.warehouse import (
    SANDBOX_DATABASE,
    read_model,
    set_up_warehouse,
    create_sandbox_warehouse,
)
from mentionmill.queries.loads import AFTER_LOAD_SQL
from mentionmill.sources.export import Export
from mentionmill.sources.landing import TrialLanding
from mentionmill.sources.scratch import new_scratch_path
from mentionmill.tables import (
    CURATED_TABLES,
    DAILY_MENTIONS,
    DATED_LINKS,
    ENTITY,
    FEED_FILES,
    GAZETTEER,
    MENTION_STATS,
    MODEL_TABLES,
    NEWS,
    STAGE,
)

# Each placeholder takes a table name or a parenthesized subquery.
DAILY_MENTIONS_SQL_TEMPLATE = """
WITH redirects AS MATERIALIZED (
    SELECT upper(rule.synonym_nm) AS entity_name, entity_id AS target_id, target.entity_name AS target_name
    FROM {synonyms} rule JOIN {entity} target ON target.entity_name = upper(rule.entity_nm)
), counts_for AS MATERIALIZED (
    SELECT entity_id, entity_type_id, target_id, count(*) AS times
    FROM (
        SELECT entity_id, entity_type_id, target_id, target_name FROM {entity} JOIN redirects USING (entity_name)
        UNION ALL
        SELECT entity_id, entity_type_id, entity_id, entity_name FROM {entity} ANTI JOIN redirects USING (entity_name)
    ) ANTI JOIN {exceptions} hidden ON upper(hidden.entity_name) = target_name
    WHERE entity_type_id IS NOT NULL
    GROUP BY ALL
)
SELECT target_id AS entity_id, news_date, news_src_id, entity_type_id, sum(times)::BIGINT AS mention_qnt
FROM {links} JOIN {news} USING (news_id) JOIN counts_for USING (entity_id)
GROUP BY 1, 2, 3, 4
"""
STORED_INPUTS = dict(
    news="news",
    entity="entity",
    links="news_x_entity",
    synonyms="ref_synonyms",
    exceptions="ref_exceptions",
)
DAILY_MENTIONS_SQL = DAILY_MENTIONS_SQL_TEMPLATE.format_map(STORED_INPUTS)


def daily_mentions_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the daily mentions mart over the full history."""
    warehouse = create_sandbox_warehouse(Export(spark, sf_dir))
    marts.build_daily_mentions(warehouse)
    return warehouse.read(DAILY_MENTIONS).drop("load_time")


# The placeholder takes a daily mart query. Totals and ranks are computed separately for each date.
STATISTICS_SQL_TEMPLATE = """
WITH daily AS MATERIALIZED ({daily}), totals AS (
    SELECT actual_date, entity_id, news_src_id, entity_type_id,
           sum(mention_qnt) FILTER (news_date = actual_date)::BIGINT AS daily_qnt,
           sum(mention_qnt) FILTER (actual_date - news_date <= 7)::BIGINT AS weekly_qnt,
           sum(mention_qnt)::BIGINT AS monthly_qnt
    FROM (SELECT DISTINCT news_date AS actual_date FROM daily) JOIN daily ON actual_date - news_date BETWEEN 0 AND 30
    GROUP BY ALL
)
SELECT actual_date, entity_id, news_src_id, entity_type_id,
       daily_qnt, dense_rank() OVER (ranking ORDER BY daily_qnt DESC NULLS LAST)::INT AS daily_rank,
       weekly_qnt, dense_rank() OVER (ranking ORDER BY weekly_qnt DESC NULLS LAST)::INT AS weekly_rank,
       monthly_qnt, dense_rank() OVER (ranking ORDER BY monthly_qnt DESC)::INT AS monthly_rank
FROM totals
WINDOW ranking AS (PARTITION BY actual_date, news_src_id, entity_type_id)
QUALIFY daily_qnt IS NOT NULL
"""
STATISTICS_SQL = STATISTICS_SQL_TEMPLATE.format(daily=DAILY_MENTIONS_SQL)


def mention_stats_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the statistics mart over the full history."""
    warehouse = create_sandbox_warehouse(Export(spark, sf_dir))
    marts.build_marts(warehouse)
    return warehouse.read(MENTION_STATS).drop("load_time")


MENTIONS_REPORT_SQL = f"""
SELECT news_date, news_src_name, entity_type_name, entity_name, mention_qnt
FROM ({DAILY_MENTIONS_SQL}) NATURAL JOIN ref_news_src NATURAL JOIN ref_entity_type JOIN entity USING (entity_id)
"""


def mentions_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the view of daily mention counts with IDs resolved to names."""
    warehouse = create_sandbox_warehouse(Export(spark, sf_dir))
    marts.build_daily_mentions(warehouse)
    warehouse.serve(SANDBOX_DATABASE)
    return spark.table(f"{SANDBOX_DATABASE}.vw_mentions")


STATISTICS_REPORT_SQL = f"""
SELECT actual_date, entity_type_name, news_src_name, entity_name, COLUMNS('_(qnt|rank)$')
FROM (FROM ({STATISTICS_SQL}) WHERE actual_date <= DATE '2024-03-10' QUALIFY max(actual_date) OVER () = actual_date + 1)
NATURAL JOIN ref_news_src NATURAL JOIN ref_entity_type JOIN entity USING (entity_id)
"""


def mention_stats_report(
    spark: SparkSession, sf_dir: str, today: date = date(2024, 3, 10)
) -> DataFrame:
    """Build the marts through ``today`` and return the view of totals and ranks for the last complete day."""
    warehouse = create_sandbox_warehouse(Export(spark, sf_dir))
    marts.build_marts(warehouse, through=today)
    warehouse.serve(SANDBOX_DATABASE)
    return spark.table(f"{SANDBOX_DATABASE}.vw_mentions_stat")


TRACED_MENTIONS_SQL = """
WITH redirects AS (
    SELECT upper(rule.synonym_nm) AS synonym, target.entity_id, target.entity_name
    FROM ref_synonyms rule JOIN entity target ON target.entity_name = upper(rule.entity_nm)
), traced AS (
    SELECT news_id, linked.entity_id AS linked_id, ifnull(redirects.entity_id, linked.entity_id) AS entity_id,
           news_date, news_src_id, news_external_uid, linked.entity_name AS linked_name,
           ifnull(redirects.entity_name, linked.entity_name) AS entity_name, entity_type_id, count(*) AS rule_rows
    FROM news_x_entity link JOIN news USING (news_id) JOIN entity linked ON linked.entity_id = link.entity_id
    LEFT JOIN redirects ON synonym = linked.entity_name
    WHERE news_date BETWEEN DATE '2024-02-08' AND DATE '2024-03-09' AND entity_type_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (rule_rows),
       CASE WHEN entity_name IN (SELECT upper(hidden.entity_name) FROM ref_exceptions hidden) THEN 'hidden'
            WHEN entity_id = linked_id THEN 'own' ELSE 'folded' END AS outcome,
       if(entity_name IN (SELECT upper(hidden.entity_name) FROM ref_exceptions hidden), 0, rule_rows) AS mention_qnt
FROM traced
"""


def mention_drilldown(
    spark: SparkSession,
    sf_dir: str,
    start: date = date(2024, 2, 8),
    end: date = date(2024, 3, 9),
) -> DataFrame:
    """Trace mention counts in a date range back to news items, flagging synonym remaps and exclusions."""
    folder = new_scratch_path(spark, "warehouse")
    set_up_warehouse(
        spark,
        folder,
        Export(spark, sf_dir),
        database=None,
        seeded=(*CURATED_TABLES, NEWS, ENTITY, DATED_LINKS),
    )
    return marts.drill_down(spark, folder, start, end)


RANK_CHANGES_SQL = f"""
WITH ranked AS MATERIALIZED ({STATISTICS_SQL})
SELECT later.actual_date, entity_id, news_src_id, entity_type_id,
       later.weekly_rank, earlier.weekly_rank - later.weekly_rank AS weekly_climb,
       later.monthly_rank, earlier.monthly_rank - later.monthly_rank AS monthly_climb
FROM ranked later JOIN ranked earlier USING (entity_id, news_src_id, entity_type_id)
WHERE later.actual_date = earlier.actual_date + 1 AND (weekly_climb != 0 OR monthly_climb != 0)
"""


def rank_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return entities whose weekly or monthly rank changed day over day."""
    export = Export(spark, sf_dir)
    daily_mentions = daily_counts.compute_daily_mentions(
        *read_model(export), Rules(export)
    )
    return statistics.compute_rank_changes(
        statistics.compute_mention_statistics(daily_mentions)
    )


_EARLIER_RULES = dict(
    synonyms="(FROM ref_synonyms WHERE load_time < TIMESTAMPTZ '2024-03-01 00:00:00+00')",
    exceptions="(FROM ref_exceptions WHERE load_time < TIMESTAMPTZ '2024-03-01 00:00:00+00')",
)
RULE_IMPACT_SQL = f"""
SELECT entity_id, news_date, news_src_id, entity_type_id,
       ifnull(earlier.mention_qnt, 0) AS old_qnt, ifnull(present.mention_qnt, 0) AS new_qnt,
       CASE WHEN old_qnt = 0 THEN 'added' WHEN new_qnt = 0 THEN 'removed' ELSE 'changed' END AS change_kind
FROM ({DAILY_MENTIONS_SQL_TEMPLATE.format_map(STORED_INPUTS | _EARLIER_RULES)}) earlier
FULL JOIN ({DAILY_MENTIONS_SQL}) present USING (entity_id, news_date, news_src_id, entity_type_id)
WHERE old_qnt != new_qnt
"""


def late_rule_impact(
    spark: SparkSession, sf_dir: str, since: datetime = datetime(2024, 3, 1, tzinfo=UTC)
) -> DataFrame:
    """Preview a backfill by returning the daily counts affected by rules added at or after ``since``."""
    export = Export(spark, sf_dir)
    rules = Rules(export)
    return daily_counts.compute_rule_impact(
        *read_model(export), rules.as_of(since), rules
    )


_LOADED_MODEL = dict(
    news="loaded_news",
    entity="loaded_entity",
    links="(SELECT news_id, entity_id FROM news_x_entity UNION SELECT news_id, entity_id FROM paired)",
)
DAILY_MENTIONS_AFTER_LOAD_SQL = f"""
WITH {AFTER_LOAD_SQL}, mart AS (
    FROM ({DAILY_MENTIONS_SQL}) WHERE news_date NOT BETWEEN DATE '2024-03-12' AND DATE '2024-03-14'
    UNION ALL
    FROM ({DAILY_MENTIONS_SQL_TEMPLATE.format_map(STORED_INPUTS | _LOADED_MODEL)})
    WHERE news_date BETWEEN DATE '2024-03-12' AND DATE '2024-03-14'
)
SELECT news_date, news_src_id, mart.entity_type_id, entity_name, mention_qnt
FROM mart JOIN loaded_entity USING (entity_id)
"""


def stage_to_marts(
    spark: SparkSession, sf_dir: str, today: date = date(2024, 3, 14)
) -> DataFrame:
    """Load the export's staging table, refresh the marts and return the full daily mart with entity names."""
    warehouse = create_sandbox_warehouse(
        Export(spark, sf_dir), (*CURATED_TABLES, STAGE, *MODEL_TABLES)
    )
    marts.build_marts(warehouse)
    warehouse = processing.process_stage(spark, warehouse.url, today)
    daily_mentions = with_entity_name(
        warehouse.read(DAILY_MENTIONS), warehouse.read(ENTITY)
    )
    return daily_mentions.select(
        "news_date", "news_src_id", "entity_type_id", "entity_name", "mention_qnt"
    )


def processing_run(
    spark: SparkSession, sf_dir: str, today: date = date(2024, 3, 14)
) -> DataFrame:
    """Run the full pipeline on the export's feeds and return statistics with entity names for the refreshed dates."""
    export = Export(spark, sf_dir)
    warehouse = create_sandbox_warehouse(export)
    landing = TrialLanding.holding(export.read(FEED_FILES))
    marts.build_marts(warehouse)
    tagger = gazetteer_tagger(export.read(GAZETTEER))
    warehouse = processing.process_landing(
        spark, landing.url, warehouse.url, today, tagger=tagger, retire=landing.delete
    )
    return marts.named_statistics(warehouse, marts.get_refresh_dates(today))
