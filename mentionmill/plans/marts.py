"""Full builds and incremental refreshes of the daily and statistics marts."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.functions.dates import (
    DEFAULT_ZONE,
    DateRange,
    days_around,
    distinct_dates,
    now,
    today_in,
)
from mentionmill.operators.daily_counts import (
    COUNTED_NEWS_COLUMNS,
    DAILY_KEY,
    merge_counts,
    compute_daily_mentions,
    trace_mentions,
    find_invalid_links,
)
from mentionmill.operators.reports import with_entity_name
from mentionmill.operators.statistics import (
    MEASURES,
    MONTH_LOOKBACK,
    compute_mention_statistics,
)
from mentionmill.plans.warehouse import Warehouse, read_model, get_time_zone
from mentionmill.session import run_concurrently
from mentionmill.sources.scratch import materialize, scratch_scope
from mentionmill.sources.store import Change, overwrite, overwrite_partitions
from mentionmill.tables import (
    DAILY_MENTIONS,
    DAILY_RISES,
    DATED_LINKS,
    ENTITY,
    MENTION_STATS,
    NEWS,
    REJECTED_LINKS,
)

# The regular refresh covers today and this many preceding days.
REFRESH_LOOKBACK = 2

# High watermarks (load time in microseconds) of the links counted in the daily mart. The _ALL_DATES
# entry covers the whole mart, and dates refreshed since then have their own entries.
_LINKS_WATERMARK_KEY = "links_counted_through"
_ALL_DATES = "all"
# Marker listing the dates whose links have changed since they were last computed in both marts.
_STALE_DATES_KEY = "outdated_dates"


def get_refresh_dates(today: date | None = None, zone: str = DEFAULT_ZONE) -> DateRange:
    """Return the date range covered by a regular refresh."""
    today = today or today_in(zone)
    return DateRange(today - timedelta(days=REFRESH_LOOKBACK), today)


def _get_max_load_time(links: DataFrame) -> int | None:
    return links.agg(F.unix_micros(F.max("load_time"))).first()[0]


def _plan_daily_rebuild(warehouse: Warehouse, daily: DataFrame) -> list[Change]:
    return [
        overwrite(DAILY_MENTIONS, daily.withColumn("load_time", now())),
        overwrite(REJECTED_LINKS, lambda: find_invalid_links(*read_model(warehouse))),
    ]


def build_daily_mentions(warehouse: Warehouse) -> None:
    """Rebuild the daily mart from the full history. Links missing their news, entity or type are quarantined."""
    with scratch_scope(warehouse.spark):
        news, entity, links = read_model(warehouse)
        daily, watermark = run_concurrently(
            warehouse.spark,
            lambda: compute_daily_mentions(news, entity, links, warehouse.rules),
            lambda: _get_max_load_time(links),
        )
        warehouse.commit(
            *_plan_daily_rebuild(warehouse, daily),
            marks={_LINKS_WATERMARK_KEY: {_ALL_DATES: watermark}},
        )


def build_marts(warehouse: Warehouse, through: date | None = None) -> None:
    """Rebuild both marts, optionally only up to and including the ``through`` date.

    The statistics report shows the day before the latest date, so future-dated news would shift it to the wrong day.
    The regular refresh counts such news once its date is reached.
    """
    with scratch_scope(warehouse.spark):
        news, entity, links = read_model(warehouse)
        news_in_range = (
            news if through is None else news.filter(F.col("news_date") <= through)
        )
        daily, watermark = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                compute_daily_mentions(news_in_range, entity, links, warehouse.rules)
            ),
            lambda: _get_max_load_time(links),
        )
        warehouse.commit(
            *_plan_daily_rebuild(warehouse, daily),
            overwrite(
                MENTION_STATS,
                lambda: compute_mention_statistics(daily).withColumn(
                    "load_time", now()
                ),
            ),
            marks={_LINKS_WATERMARK_KEY: {_ALL_DATES: watermark}},
        )


def _read_model_for_dates(
    warehouse: Warehouse, dates: Collection[date]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read all entities, plus the news and links for ``dates``. Other date partitions are pruned."""
    return (
        warehouse.read(NEWS, dates),
        warehouse.read(ENTITY),
        warehouse.read(DATED_LINKS, dates),
    )


def refresh_daily_mentions(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> None:
    """Recompute daily counts for ``dates`` (default: the regular refresh range). Other partitions are untouched."""
    dates = dates or get_refresh_dates(zone=get_time_zone(warehouse))
    with scratch_scope(warehouse.spark):
        news, entity, links = _read_model_for_dates(warehouse, dates)
        if warehouse.attachment(NEWS):
            # Attached files contain all dates, which inflates the size estimate for the filtered news.
            news = materialize(news.select(*COUNTED_NEWS_COLUMNS))
        daily, watermark = run_concurrently(
            warehouse.spark,
            lambda: compute_daily_mentions(news, entity, links, warehouse.rules),
            lambda: _get_max_load_time(links),
        )
        warehouse.commit(
            overwrite_partitions(
                DAILY_MENTIONS, daily.withColumn("load_time", now()), dates
            ),
            marks={
                _LINKS_WATERMARK_KEY: warehouse.mark(_LINKS_WATERMARK_KEY, {})
                | {day.isoformat(): watermark for day in dates}
            },
        )


def refresh_statistics(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> None:
    """Recompute statistics for ``dates`` (default: the regular refresh range) from the stored daily mart."""
    dates = list(dates or get_refresh_dates(zone=get_time_zone(warehouse)))
    with scratch_scope(warehouse.spark):
        daily = warehouse.read(
            DAILY_MENTIONS, days_around(dates, before=MONTH_LOOKBACK)
        )
        statistics = compute_mention_statistics(
            daily, DateRange(min(dates), max(dates))
        )
        refreshed_stats = statistics.filter(
            F.col("actual_date").isin(dates)
        ).withColumn("load_time", now())
        warehouse.commit(overwrite_partitions(MENTION_STATS, refreshed_stats, dates))


def refresh_marts(warehouse: Warehouse, dates: Collection[date] | None = None) -> None:
    """Run the regular refresh: the daily mart first, then the statistics for the same dates."""
    dates = dates or get_refresh_dates(zone=get_time_zone(warehouse))
    refresh_daily_mentions(warehouse, dates)
    refresh_statistics(warehouse, dates)


def backfill(
    warehouse: Warehouse, dates: Collection[date], today: date | None = None
) -> None:
    """Recompute past dates with the current rules, then all statistics up to today whose windows include them."""
    end_date = max(*dates, today or today_in(get_time_zone(warehouse)))
    refresh_daily_mentions(warehouse, dates)
    refresh_statistics(
        warehouse,
        [day for day in days_around(dates, after=MONTH_LOOKBACK) if day <= end_date],
    )


def make_stale_dates_marker(
    warehouse: Warehouse, dates: Iterable[date]
) -> dict[str, list[str]]:
    """Build the marker that flags ``dates`` for ``backfill_stale_dates``. Commit it with the link changes."""
    return {
        _STALE_DATES_KEY: sorted(
            {*warehouse.mark(_STALE_DATES_KEY, []), *(day.isoformat() for day in dates)}
        )
    }


def backfill_stale_dates(warehouse: Warehouse, today: date | None = None) -> None:
    """Backfill stale dates up to today. Future dates are left to the regular refresh."""
    today = today or today_in(get_time_zone(warehouse))
    if dates := [
        day
        for day in map(date.fromisoformat, warehouse.mark(_STALE_DATES_KEY, []))
        if day <= today
    ]:
        backfill(warehouse, dates, today)
        warehouse.commit(marks={_STALE_DATES_KEY: []})


def drill_down(
    spark: SparkSession, warehouse_folder: str, start: date, end: date
) -> DataFrame:
    """Return the news and links underlying the counts for a date range, showing how the rules applied to each."""
    warehouse = Warehouse(spark, warehouse_folder)
    return trace_mentions(
        *_read_model_for_dates(warehouse, DateRange(start, end)), warehouse.rules
    )


def named_statistics(warehouse: Warehouse, dates: DateRange | None = None) -> DataFrame:
    """Return the stored statistics with entity ids resolved to names, optionally limited to ``dates``."""
    with_names = with_entity_name(
        warehouse.read(MENTION_STATS, dates), warehouse.read(ENTITY)
    )
    return with_names.select(
        "actual_date", "entity_name", "news_src_id", "entity_type_id", *MEASURES
    )


def _read_links_since_merge(warehouse: Warehouse) -> DataFrame:
    """Read the links loaded since the last build or merge. The load time filter skips older files."""
    links = warehouse.read(DATED_LINKS)
    watermark = warehouse.mark(_LINKS_WATERMARK_KEY, {}).get(_ALL_DATES)
    return (
        links
        if watermark is None
        else links.filter(F.col("load_time") > F.timestamp_micros(F.lit(watermark)))
    )


def _filter_unrefreshed_links(warehouse: Warehouse, links: DataFrame) -> DataFrame:
    """Exclude links already counted by a refresh of their date."""
    raw_watermarks = {
        day: watermark
        for day, watermark in warehouse.mark(_LINKS_WATERMARK_KEY, {}).items()
        if day != _ALL_DATES
    }
    if not raw_watermarks:
        return links
    watermarks_by_date = {
        date.fromisoformat(day): watermark for day, watermark in raw_watermarks.items()
    }
    watermark_lookup = warehouse.spark.createDataFrame(
        list(watermarks_by_date.items()), "news_date date, through bigint"
    )
    refreshed_news = (
        warehouse.read(NEWS, watermarks_by_date)
        .join(watermark_lookup, "news_date")
        .select("news_id", "through")
    )
    return links.join(refreshed_news, "news_id", "left").filter(
        "through IS NULL OR unix_micros(load_time) > through"
    )


def merge_new_links(warehouse: Warehouse) -> DataFrame:
    """Upsert counts for unprocessed links of any date into the daily mart and return the changed rows.

    Only affected date partitions are rewritten. The watermark is committed together with the counts,
    so neither a rerun nor an intervening refresh double-counts a link.
    """
    with scratch_scope(warehouse.spark):
        links = _read_links_since_merge(warehouse)
        watermark = _get_max_load_time(links) or warehouse.mark(
            _LINKS_WATERMARK_KEY, {}
        ).get(_ALL_DATES)
        link_dates = (
            None
            if warehouse.attachment(DATED_LINKS)
            else distinct_dates(links, "news_date")
        )
        news = warehouse.read(NEWS, link_dates)
        entity = warehouse.read(ENTITY)
        new_counts = materialize(
            compute_daily_mentions(
                news,
                entity,
                _filter_unrefreshed_links(warehouse, links),
                warehouse.rules,
            )
        )
        dates = distinct_dates(new_counts, "news_date")
        new_counts = new_counts.withColumn("load_time", now())
        warehouse.commit(
            overwrite_partitions(
                DAILY_MENTIONS,
                merge_counts(
                    warehouse.read(DAILY_MENTIONS, dates), new_counts, DAILY_KEY
                ),
                dates,
            ),
            overwrite(DAILY_RISES, new_counts),
            marks={_LINKS_WATERMARK_KEY: {_ALL_DATES: watermark}},
        )
    increments = warehouse.read(DAILY_RISES).select(
        *DAILY_KEY, F.col("mention_qnt").alias("added_qnt")
    )
    merge_action = F.when(
        F.col("added_qnt") == F.col("mention_qnt"), "insert"
    ).otherwise("update")
    return (
        warehouse.read(DAILY_MENTIONS, dates)
        .join(increments, DAILY_KEY)
        .withColumn("merge_action", merge_action)
    )
