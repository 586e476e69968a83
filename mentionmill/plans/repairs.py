"""Repair jobs for historical data: reload quarantined rows, and rebuild or retag from the archived feeds.

Each job marks the affected dates as stale in the same commit that changes their links, then backfills those
dates. A rerun after an interruption therefore completes the work, and a rerun after success changes no links.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.functions.dates import (
    DEFAULT_ZONE,
    distinct_dates,
    local_date,
    now,
    today_in,
)
from mentionmill.operators import conform, feeds, quality
from mentionmill.operators.conform import LINK_KEY
from mentionmill.operators.partitioning import (
    broadcast_or_hash_join,
    broadcast_or_salted_join,
)
from mentionmill.operators.tagging import Tagger, tag_items
from mentionmill.plans import loading, marts, staging
from mentionmill.plans.warehouse import (
    Warehouse,
    upsert_curated_rows,
    set_up_warehouse,
    get_time_zone,
)
from mentionmill.sources.export import Export
from mentionmill.sources.landing import list_files
from mentionmill.sources.scratch import materialize, scratch_scope
from mentionmill.sources.store import append, overwrite, overwrite_partitions
from mentionmill.tables import (
    CURATED_TABLES,
    DAILY_MENTIONS,
    DATED_LINKS,
    ENTITY,
    LINK_CHANGES,
    MENTION_STATS,
    NEWS,
    REJECTED_STAGE_ROWS,
    RELEASED_STAGE_ROWS,
    SOURCES,
    STAGE,
)

# Marker naming the job that has committed its entities and news but not yet its links.
_PARTIAL_LOAD_KEY = "half_loaded_by"


def _load_entities_and_news(
    warehouse: Warehouse, batch: DataFrame, job_name: str
) -> None:
    """Load a batch's entities and news idempotently. A retry skips news without a uid to avoid duplicates."""
    if warehouse.mark(_PARTIAL_LOAD_KEY) == job_name:
        batch = batch.withColumn(
            "news_datetime",
            F.when(F.col("news_uid").isNotNull(), F.col("news_datetime")),
        )
    loading.load_ends(warehouse, batch, marks={_PARTIAL_LOAD_KEY: job_name})


def find_unlisted_sources(warehouse: Warehouse) -> DataFrame:
    """Return the unregistered source codes in quarantine as source table rows, using the code as the name."""
    source_codes = (
        warehouse.read(REJECTED_STAGE_ROWS)
        .filter("violation = 'unknown_source'")
        .select("news_src")
        .distinct()
    )
    sources = source_codes.selectExpr(
        "news_src AS news_src_id", "news_src AS news_src_name"
    )
    return broadcast_or_salted_join(
        sources, warehouse.read(SOURCES), "news_src_id", "left_anti"
    )


def reload_quarantine(
    spark: SparkSession,
    warehouse_folder: str,
    today: date | None = None,
    sources: DataFrame | None = None,
) -> Warehouse:
    """Upsert ``sources``, reload the quarantined staging rows that are now valid news, and backfill their dates.

    A row is removed from quarantine in the same commit that writes its links. Other rows keep their existing violations.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    if sources is not None:
        upsert_curated_rows(warehouse, SOURCES, sources, check_widths=False)
    with scratch_scope(spark):
        quarantined, rules = warehouse.read(REJECTED_STAGE_ROWS), warehouse.rules
        known_sources = rules.sources.selectExpr(
            "news_src_id AS news_src", "true AS is_listed"
        )
        quarantined = broadcast_or_salted_join(
            quarantined, known_sources, "news_src", "left"
        )
        # Include rows that a catch-up could not assign to a run, since a reload does not require one.
        is_resolved = F.expr(
            "violation IN ('unknown_source', 'no_run') AND is_listed IS NOT NULL"
        )
        released = quarantined.filter(is_resolved & F.col("news_datetime").isNotNull())
        batch = materialize(released.select(*STAGE.columns, "copies").distinct())
        if not quarantined.filter(is_resolved).isEmpty():
            _load_entities_and_news(warehouse, batch, "reload")
            links = materialize(loading.new_links(warehouse, batch))
            warehouse.commit(
                append(DATED_LINKS, links),
                append(RELEASED_STAGE_ROWS, batch),
                overwrite(REJECTED_STAGE_ROWS, quarantined.filter(~is_resolved)),
                marks={
                    _PARTIAL_LOAD_KEY: None,
                    **marts.make_stale_dates_marker(
                        warehouse, distinct_dates(links, "news_date")
                    ),
                },
            )
    marts.backfill_stale_dates(warehouse, today)
    return warehouse


def build_quarantine_report(warehouse: Warehouse) -> DataFrame:
    """Report reloaded, quarantined and current warehouse counts for each date and source that ever had news rejected."""
    group_keys = ["news_date", "news_src_id"]
    rejected = warehouse.read(REJECTED_STAGE_ROWS).filter(
        F.col("violation").isin(*quality.NEWS_VIOLATIONS)
    )
    quarantined = (
        rejected.drop("violation").distinct().withColumnRenamed("copies", "kept_rows")
    )
    reloaded = warehouse.read(RELEASED_STAGE_ROWS).withColumnRenamed(
        "copies", "reloaded_rows"
    )
    metrics = reloaded.unionByName(quarantined, allowMissingColumns=True).select(
        local_date("news_datetime", get_time_zone(warehouse)).alias("news_date"),
        F.col("news_src").alias("news_src_id"),
        "reloaded_rows",
        "kept_rows",
    )
    dates = distinct_dates(metrics, "news_date")
    # Wrap the date and source in a struct to make the join null-safe.
    join_key = F.struct(*group_keys).alias("group")
    report_groups = materialize(metrics.select(join_key).distinct())
    news = broadcast_or_salted_join(
        warehouse.read(NEWS, dates).select("news_id", join_key),
        report_groups,
        "group",
        "left_semi",
    )
    news = materialize(news.select("news_id", "group.*"))
    links = warehouse.read(DATED_LINKS, dates).select("news_id")
    for table_metrics in (
        news.selectExpr(*group_keys, "1L AS news_count"),
        broadcast_or_hash_join(links, news, ["news_id"]).selectExpr(
            *group_keys, "1L AS link_count"
        ),
        warehouse.read(DAILY_MENTIONS, dates).select(*group_keys, "mention_qnt"),
        warehouse.read(MENTION_STATS, dates).selectExpr(
            "actual_date AS news_date", "news_src_id", "monthly_qnt"
        ),
    ):
        metrics = metrics.unionByName(table_metrics, allowMissingColumns=True)
    agg_exprs = (
        F.coalesce(F.sum(column), F.lit(0)).alias(column)
        for column in metrics.columns
        if column not in group_keys
    )
    return (
        metrics.groupBy(*group_keys)
        .agg(*agg_exprs)
        .filter("reloaded_rows + kept_rows > 0")
    )


def rebuild(
    spark: SparkSession,
    archive: str,
    warehouse_folder: str,
    today: date | None = None,
    zone: str = DEFAULT_ZONE,
    *,
    tagger: Tagger,
    rules: Export | Warehouse,
) -> Warehouse:
    """Build a new warehouse in time zone ``zone`` from archived feed files and the curated tables in ``rules``.

    The archived files are not moved. Future-dated news is stored but not counted.
    """
    warehouse = set_up_warehouse(
        spark, warehouse_folder, rules, zone=zone, database=None, seeded=CURATED_TABLES
    )
    with scratch_scope(spark):
        staging.stage_files(warehouse, list_files(spark, archive), archive, tagger)
    if not warehouse.is_clear(STAGE):
        loading.load_stage(warehouse)
    marts.build_marts(warehouse, through=today or today_in(zone))
    return warehouse


def retag(
    spark: SparkSession,
    archive: str,
    warehouse_folder: str,
    tagger: Tagger,
    today: date | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Retag the archived feeds, insert and delete links to match, and return the changed links.

    Existing news and entities are preserved with their ids. News missing from the archive keeps its links, so
    migrated history is unaffected. ``zone``, if given, must match the warehouse's time zone.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    if zone not in (None, get_time_zone(warehouse)):
        raise ValueError(
            f"This warehouse dates its news in {get_time_zone(warehouse)}; rebuild it to change that"
        )
    with scratch_scope(spark):
        items = feeds.filter_valid_items(
            staging.parse_files(warehouse, list_files(spark, archive), archive)
        )
        batch = materialize(tag_items(items, tagger).names)
        _load_entities_and_news(warehouse, batch, "retag")

        news = warehouse.read(NEWS)
        stored_links = warehouse.read(DATED_LINKS)
        archived_news = news.join(
            items.select(F.col("guid").alias("news_external_uid")),
            "news_external_uid",
            "left_semi",
        )
        previous_links = stored_links.select(*LINK_KEY).join(
            archived_news.select("news_id", "news_date"), "news_id"
        )
        retagged_links = conform.build_staged_links(
            batch, news, warehouse.read(ENTITY), warehouse.rules
        )
        changes = materialize(
            previous_links.withColumn("change_kind", F.lit("withdrawn"))
            .unionByName(retagged_links.withColumn("change_kind", F.lit("added")))
            .groupBy(*LINK_KEY, "news_date")
            .agg(
                F.expr("if(count(*) = 1, max(change_kind), NULL) AS change_kind"),
                now().alias("load_time"),
            )
            .dropna()
        )
        dates = distinct_dates(changes, "news_date")
        unchanged_links = warehouse.read(DATED_LINKS, dates).join(
            changes, LINK_KEY, "left_anti"
        )
        corrected_links = unchanged_links.unionByName(
            changes.filter("change_kind = 'added'").drop("change_kind")
        )
        commit = warehouse.commit(
            overwrite_partitions(DATED_LINKS, corrected_links, dates),
            append(LINK_CHANGES, changes),
            marks={
                _PARTIAL_LOAD_KEY: None,
                **marts.make_stale_dates_marker(warehouse, dates),
            },
        )
    marts.backfill_stale_dates(warehouse, today)
    return conform.denormalize_links(
        commit.rows(LINK_CHANGES), news, warehouse.read(ENTITY), "change_kind"
    )
