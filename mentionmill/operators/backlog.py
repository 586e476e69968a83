"""Backfill a series of missed runs in a single pass instead of replaying each one.

Runs are append-only, so it is enough to find the first run that inserts each entity, news item and link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.functions.dates import HOUR, time_bucket
from mentionmill.operators import conform
from mentionmill.operators.partitioning import anti_join_history
from mentionmill.operators.rules import Rules
from mentionmill.sources.scratch import materialize

# Runs start at minute 40 of every even UTC hour.
RUN_INTERVAL = 2 * HOUR
RUN_OFFSET = 40 * 60


def with_run_start(stage: DataFrame) -> DataFrame:
    """Add ``run_start``, the latest run start at or before ``load_date``. Rows with a null load date are dropped."""
    run_start = F.timestamp_seconds(
        time_bucket("load_date", RUN_INTERVAL, RUN_OFFSET) * RUN_INTERVAL + RUN_OFFSET
    )
    return stage.filter(F.col("load_date").isNotNull()).withColumn(
        "run_start", run_start
    )


def _min_run_start() -> Column:
    return F.min("run_start").alias("run_start")


def get_new_entities_by_run(
    staged_runs: DataFrame, entity: DataFrame, rules: Rules
) -> DataFrame:
    """Return the new entities, each with the run that first staged it."""
    new_names = conform.filter_unknown_names(
        conform.get_staged_names(staged_runs, "run_start"), entity, rules
    )
    return new_names.groupBy(*conform.ENTITY_KEY).agg(_min_run_start())


def get_new_news_by_run(
    staged_runs: DataFrame, news: DataFrame, rules: Rules, time_zone: str
) -> DataFrame:
    """Return new news items with the run that inserts them: the first run per uid, or every run for null uids."""
    candidates = materialize(
        conform.filter_valid_news(staged_runs, rules, time_zone)
        .select(*conform.NEWS_KEY, "run_start")
        .distinct()
    )
    new_news = anti_join_history(candidates, news, ["news_external_uid"])
    null_uid_run_start = F.when(F.col("news_external_uid").isNull(), F.col("run_start"))
    uid_window = Window.partitionBy("news_external_uid", null_uid_run_start).orderBy(
        "run_start"
    )
    return (
        new_news.withColumn("run_rank", F.rank().over(uid_window))
        .filter("run_rank = 1")
        .drop("run_rank")
    )


def get_staged_links_by_run(
    staged_runs: DataFrame, news: DataFrame, entity: DataFrame, rules: Rules
) -> DataFrame:
    """Return each staged link with the first run that staged it once both its news item and entity existed.

    ``news`` and ``entity`` must contain existing rows with a null ``run_start`` and new rows with it populated.
    """
    linked_mentions = conform.link_mentions(
        staged_runs.select(
            "news_uid", "entity_nm", "entity_type", "run_start"
        ).distinct(),
        news.withColumnRenamed("run_start", "news_run"),
        entity.withColumnRenamed("run_start", "entity_run"),
        rules,
    )
    eligible_links = linked_mentions.filter(
        F.col("run_start") == F.greatest("run_start", "news_run", "entity_run")
    )
    denormalized = eligible_links.withColumnRenamed("target_name", "entity_name")
    return denormalized.groupBy(
        *conform.LINK_KEY, *conform.NEWS_KEY, *conform.ENTITY_KEY
    ).agg(_min_run_start())
