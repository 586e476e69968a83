"""Trend and source comparison queries over exported mentions. Synonyms and exceptions are not applied."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mentionmill.analytics import outlets, trends
from mentionmill.functions.dates import DateRange
from mentionmill.plans.warehouse import read_model
from mentionmill.sources.export import Export

MENTIONS_SQL = """
SELECT news_id, entity_id, news_date, date_trunc('month', news_date)::DATE AS month_start,
       date_trunc('week', news_date)::DATE AS week_start, news_src_id, entity_name, entity_type_id
FROM news_x_entity JOIN news USING (news_id) JOIN entity USING (entity_id)
"""
ENTITY_DAYS_SQL = f"SELECT entity_id, entity_name, news_date, count(*) AS qnt FROM ({MENTIONS_SQL}) GROUP BY ALL"

MONTHLY_TOP_SQL = f"""
SELECT month_start, entity_id, entity_name, entity_type_id, count(*) AS mention_qnt,
       count(DISTINCT news_src_id) AS source_count,
       dense_rank() OVER (ranking ORDER BY count(*) DESC)::INT AS month_rank,
       count(*) / sum(count(*)) OVER ranking AS mention_share
FROM ({MENTIONS_SQL}) WHERE entity_type_id IS NOT NULL
GROUP BY 1, 2, 3, 4
WINDOW ranking AS (PARTITION BY month_start, entity_type_id)
QUALIFY month_rank <= 10
"""


def top_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most mentioned places, organisations and people for each month."""
    return trends.monthly_top(*read_model(Export(spark, sf_dir)))


TRENDING_DAYS_SQL = f"""
WITH days AS ({ENTITY_DAYS_SQL})
SELECT today.news_date, today.entity_id, today.entity_name, today.qnt AS mention_qnt,
       ifnull(sum(prior.qnt), 0)::BIGINT AS prior_qnt,
       (mention_qnt - prior_qnt / 30) / sqrt(prior_qnt / 30 + 1) AS trend_score
FROM (FROM days WHERE qnt >= 5) today
LEFT JOIN days prior ON prior.entity_id = today.entity_id AND today.news_date - prior.news_date BETWEEN 1 AND 30
GROUP BY 1, 2, 3, 4 HAVING 10 * mention_qnt >= prior_qnt
"""


def trending_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days on which an entity's mention count spiked above its prior 30-day average."""
    return trends.trending_days(*read_model(Export(spark, sf_dir)))


ENTITY_PROFILES_SQL = f"""
WITH mentions AS (
    SELECT news_id, entity_id, news_date, news_src_id, count(*) OVER (PARTITION BY entity_id, news_date) AS on_date,
           count(*) OVER (PARTITION BY entity_id, news_src_id) AS in_source
    FROM ({MENTIONS_SQL})
)
SELECT entity_id, entity_name, entity_type_id, count(news_id) AS mention_qnt, count(DISTINCT news_date) AS active_days,
       count(DISTINCT news_src_id) AS source_count, min(news_date) AS first_date, max(news_date) AS last_date,
       first(news_date ORDER BY on_date DESC, news_date) AS peak_date,
       first(news_src_id ORDER BY in_source DESC, news_src_id) AS main_source,
       first(news_id ORDER BY news_date DESC, news_id DESC) AS latest_news_id
FROM entity LEFT JOIN mentions USING (entity_id)
GROUP BY 1, 2, 3
"""


def entity_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per entity summarising where, when and how often it was mentioned."""
    return trends.profiles(*read_model(Export(spark, sf_dir)))


ENTITY_TIMELINES_SQL = f"""
SELECT entity_id, entity_name,
       [len([d FOR d IN days IF d = day]) FOR day IN range(70)] AS daily_counts,
       [len([d FOR d IN days IF d BETWEEN day - 7 AND day]) FOR day IN range(70)] AS weekly_sums
FROM (
    SELECT entity_id, entity_name, list(news_date - DATE '2024-01-01') AS days FROM ({MENTIONS_SQL})
    GROUP BY 1, 2 HAVING bool_or(news_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-10')
)
"""


def entity_timelines(
    spark: SparkSession,
    sf_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 3, 10),
) -> DataFrame:
    """Return zero-filled daily counts and rolling weekly sums per entity, for charting."""
    return trends.timelines(*read_model(Export(spark, sf_dir)), DateRange(start, end))


STREAKS_SQL = f"""
SELECT entity_id, min(news_date) AS start_date, max(news_date) AS end_date, count(*)::INT AS day_count,
       sum(qnt)::BIGINT AS mention_qnt, max(qnt) AS peak_qnt
FROM (
    SELECT *, count(*) FILTER (news_date - previous > 1) OVER (PARTITION BY entity_id ORDER BY news_date) AS pauses
    FROM (
        SELECT *, lag(news_date) OVER (PARTITION BY entity_id ORDER BY news_date) AS previous FROM ({ENTITY_DAYS_SQL})
    )
)
GROUP BY entity_id, pauses HAVING day_count >= 3
"""


def mention_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return streaks of at least three consecutive days on which an entity was mentioned."""
    return trends.streaks(*read_model(Export(spark, sf_dir)))


SUBTOTALS_SQL = f"""
SELECT grouping(month_start, news_src_id, entity_type_id)::INT AS total_level, month_start, news_src_id, entity_type_id,
       count(*) AS mention_qnt, count(DISTINCT news_id) AS news_count, count(DISTINCT entity_id) AS entity_count
FROM ({MENTIONS_SQL}) WHERE entity_type_id IS NOT NULL
GROUP BY CUBE (month_start, news_src_id, entity_type_id) HAVING mention_qnt > 0
"""


def mention_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count mentions, news items and entities by month, source and entity type, with all subtotals."""
    return trends.subtotals(*read_model(Export(spark, sf_dir)))


SHARE_OF_VOICE_SQL = f"""
SELECT entity_id, news_src_id, count(*) AS mention_qnt,
       count(*) / sum(count(*)) OVER (PARTITION BY entity_id) AS entity_share,
       count(*) / sum(count(*)) OVER (PARTITION BY news_src_id) AS source_share,
       source_share / (sum(count(*)) OVER (PARTITION BY entity_id) / sum(count(*)) OVER ()) AS emphasis
FROM ({MENTIONS_SQL}) GROUP BY 1, 2
"""


def share_of_voice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each source's share of an entity's mentions and its emphasis relative to all sources."""
    return outlets.voice_shares(*read_model(Export(spark, sf_dir)))


SOURCE_SIMILARITY_SQL = f"""
WITH profiles AS (SELECT week_start, news_src_id, entity_id, count(*) AS qnt FROM ({MENTIONS_SQL}) GROUP BY ALL),
norms AS (SELECT week_start, news_src_id, sqrt(sum(qnt * qnt)) AS norm FROM profiles GROUP BY ALL)
SELECT a.week_start, a.news_src_id AS source_a, other.news_src_id AS source_b, count(b.qnt) AS shared_entities,
       ifnull(sum(a.qnt * b.qnt), 0) / (sqrt(sum(a.qnt * a.qnt)) * any_value(other.norm)) AS cosine
FROM profiles a
JOIN norms other ON other.week_start = a.week_start AND other.news_src_id > a.news_src_id
LEFT JOIN profiles b ON b.week_start = a.week_start AND b.news_src_id = other.news_src_id AND b.entity_id = a.entity_id
GROUP BY 1, 2, 3
"""


def source_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the weekly cosine similarity of entity mention counts for each pair of sources."""
    return outlets.weekly_similarity(*read_model(Export(spark, sf_dir)))


FIRST_MENTIONS_SQL = f"""
WITH lags AS (
    SELECT entity_id, entity_type_id, news_src_id, min(news_date) - min(min(news_date)) OVER sources AS lag_days,
           count(*) OVER (PARTITION BY entity_id, min(news_date)) AS same_day
    FROM ({MENTIONS_SQL}) WHERE entity_type_id IS NOT NULL
    GROUP BY 1, 2, 3
    WINDOW sources AS (PARTITION BY entity_id)
    QUALIFY count(*) OVER sources > 1
)
SELECT news_src_id, entity_type_id, count(*) AS entity_count,
       count(*) FILTER (lag_days = 0 AND same_day = 1) AS sole_firsts,
       count(*) FILTER (lag_days = 0 AND same_day > 1) AS shared_firsts, median(lag_days) AS median_lag_days
FROM lags GROUP BY 1, 2
"""


def first_to_mention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how often each source is first to mention an entity, and its median lag in days."""
    return outlets.first_mentions(*read_model(Export(spark, sf_dir)))
