"""Report views for dashboards, exposing the marts with ids resolved to names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.operators.statistics import MEASURES

# Single-row view of the statistics mart's latest date, so readers do not have to scan the mart for it.
LATEST_DATE_VIEW = "dm_mentions_stat_latest"

_NAME_JOINS_SQL = """
JOIN (SELECT entity_id, entity_name FROM {database}.entity) USING (entity_id)
JOIN {database}.ref_entity_type USING (entity_type_id)
JOIN {database}.ref_news_src USING (news_src_id)
"""

# Spark SQL definition of each report view, parameterized by database.
REPORT_VIEWS = {
    # Daily counts for all dates.
    "vw_mentions": f"""
        SELECT news_date, news_src_name, entity_type_name, entity_name, mention_qnt
        FROM {{database}}.dm_mentions {_NAME_JOINS_SQL}
    """,
    # Totals and ranks for the day before the mart's latest date, since the latest is still incomplete.
    "vw_mentions_stat": f"""
        SELECT actual_date, entity_type_name, news_src_name, entity_name, {", ".join(MEASURES)}
        FROM {{database}}.dm_mentions_stat {_NAME_JOINS_SQL}
        WHERE actual_date = (SELECT date_sub(latest_date, 1) FROM {{database}}.{LATEST_DATE_VIEW})
    """,
}


def with_entity_name(mart: DataFrame, entity: DataFrame) -> DataFrame:
    """Add the entity name. Keep the mart row's type, which can differ from the entity's due to a synonym."""
    return mart.join(entity.select("entity_id", "entity_name"), "entity_id")


def compute_report_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return row and mention totals for each report view as read by ``spark``, by date, source and type."""
    group_keys = ["view_name", "report_date", "news_src_name", "entity_type_name"]
    daily, statistics = (
        spark.table(f"`{database}`.{view}")
        .select(F.lit(view), date_col, *group_keys[2:], count_col)
        .toDF(*group_keys, "mention_qnt")
        for view, date_col, count_col in zip(
            REPORT_VIEWS, ("news_date", "actual_date"), ("mention_qnt", "daily_qnt")
        )
    )
    agg_exprs = F.count("*").alias("row_count"), F.sum("mention_qnt").alias(
        "mention_qnt"
    )
    return daily.union(statistics).groupBy(*group_keys).agg(*agg_exprs)
