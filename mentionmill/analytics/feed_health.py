"""Feed health metrics: landed file inventory, new items per poll, outages and item version history."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.functions.dates import DAY, HOUR, time_bucket
from mentionmill.functions.file_names import fetched_at, source_code
from mentionmill.operators.partitioning import broadcast_or_salted_join
from mentionmill.sources.scratch import materialize

OUTAGE_SECONDS = 6 * HOUR


def build_file_inventory(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each landed file's source, fetch time, size and SHA-256 checksum."""
    file_metadata = files.select(
        "file_name",
        source_code().alias("news_src"),
        fetched_at().alias("fetched_at"),
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    known_sources = sources.select(
        F.col("news_src_id").alias("news_src"), "news_src_id"
    )
    is_known = F.col("news_src_id").isNotNull().alias("known_source")
    return broadcast_or_salted_join(
        file_metadata, known_sources, "news_src", "left"
    ).select("file_name", "news_src", "fetched_at", is_known, "size_bytes", "sha256")


def locate_files(
    files_by_folder: Mapping[str, DataFrame], stage_with_lineage: DataFrame
) -> DataFrame:
    """Return each file's folder, its size in that folder, and the number of rows staged from it."""
    folder_listings = (
        files.select(
            "file_name",
            F.lit(folder).alias("folder"),
            F.length("content").cast("bigint").alias("size_bytes"),
        )
        for folder, files in files_by_folder.items()
    )
    staged_counts = stage_with_lineage.groupBy("file_name").agg(
        F.count("*").alias("staged_rows")
    )
    return (
        reduce(DataFrame.unionByName, folder_listings)
        .join(staged_counts, "file_name", "left")
        .fillna(0, ["staged_rows"])
    )


def _entries_with_guid(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("guid") != "").withColumn("fetched_at", fetched_at())


def poll_yield(entries: DataFrame) -> DataFrame:
    """Count distinct and new items per poll. If all are new, items may have been missed since the previous poll."""
    poll_items = materialize(
        _entries_with_guid(entries)
        .select("news_src", "fetched_at", "file_name", "guid")
        .distinct()
    )
    poll_key = F.struct("fetched_at", "file_name")
    new_counts = (
        poll_items.groupBy("news_src", "guid")
        .agg(F.min(poll_key)["file_name"].alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("new_count"))
    )
    first_polls = materialize(
        poll_items.groupBy("news_src").agg(
            F.min(poll_key)["file_name"].alias("first_file")
        )
    )
    guid_counts = poll_items.groupBy("file_name", "news_src", "fetched_at").agg(
        F.count("*").alias("guid_count")
    )
    poll_stats = broadcast_or_salted_join(
        guid_counts.join(new_counts, "file_name", "left").fillna(0, ["new_count"]),
        first_polls,
        "news_src",
    )
    has_possible_gap = F.expr(
        "new_count = guid_count AND file_name != first_file"
    ).alias("possible_gap")
    return poll_stats.select(
        "file_name",
        "news_src",
        "fetched_at",
        "guid_count",
        "new_count",
        has_possible_gap,
    )


def outages(
    feed_log: DataFrame, sources: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in which a known source delivered no file with items.

    An outage cannot fit inside a time bucket of that length, so each bucket is first aggregated to its
    earliest and latest usable fetch. The per-source window then sorts buckets rather than individual files.
    """
    files = materialize(
        feed_log.select(
            F.col("news_src").alias("news_src_id"),
            fetched_at().alias("at"),
            (F.col("item_count") > 0).alias("usable"),
        )
    )
    known_sources = sources.select("news_src_id")
    time_bounds = files.agg(F.array(F.min("at"), F.max("at"))).scalar()
    fetches = broadcast_or_salted_join(
        files.filter("usable").drop("usable"), known_sources, "news_src_id", "left_semi"
    ).unionByName(known_sources.withColumn("at", F.explode(time_bounds)))
    buckets = fetches.groupBy("news_src_id", time_bucket("at", threshold_seconds)).agg(
        F.min("at").alias("outage_end"), F.max("at").alias("latest")
    )
    previous_fetch = F.lag("latest").over(
        Window.partitionBy("news_src_id").orderBy("latest")
    )
    gaps = buckets.select(
        "news_src_id", previous_fetch.alias("outage_start"), "outage_end"
    ).filter(
        F.unix_seconds("outage_end") - F.unix_seconds("outage_start")
        > threshold_seconds
    )

    gap_buckets = F.sequence(
        time_bucket("outage_start", threshold_seconds),
        time_bucket("outage_end", threshold_seconds),
    )
    unusable_files = files.filter(~F.col("usable")).withColumn(
        "slot", time_bucket("at", threshold_seconds)
    )
    return (
        gaps.withColumn("slot", F.explode(gap_buckets))
        .join(unusable_files, ["news_src_id", "slot"], "left")
        .groupBy("news_src_id", "outage_start", "outage_end")
        .agg(
            F.count_if(F.expr("outage_start < at AND at < outage_end")).alias(
                "unusable_files"
            )
        )
    )


def item_versions(entries: DataFrame) -> DataFrame:
    """Return one row per item version: a run of consecutive polls with the same publication date and description.

    An item can remain in its feed indefinitely, so the window over its snapshots is partitioned by day.
    Runs are then merged across days by comparing each day's first content with the previous day's last.
    """
    item_key = ["news_src", "guid"]
    item_day_key = ["news_src", "guid", "day"]
    snapshots = (
        _entries_with_guid(entries)
        .withColumn("day", time_bucket("fetched_at", DAY))
        .groupBy(*item_day_key, "fetched_at", "file_name")
        .agg(F.min_by(F.struct("pub_date", "description"), "item_no").alias("content"))
    )
    intraday_window = Window.partitionBy(*item_day_key).orderBy(
        "fetched_at", "file_name"
    )
    runs = materialize(
        snapshots.withColumn(
            "changed", F.col("content") != F.lag("content").over(intraday_window)
        )
        .withColumn("run", F.count_if("changed").over(intraday_window))
        .groupBy(*item_day_key, "run", "content")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("polls"),
        )
    )

    daily_summaries = runs.groupBy(*item_day_key).agg(
        F.min_by("content", "run").alias("opening"),
        F.max_by("content", "run").alias("closing"),
        F.max("run").alias("changes"),
    )
    cross_day_window = Window.partitionBy(*item_key).orderBy("day")
    is_new_version = ~F.col("opening").eqNullSafe(
        F.lag("closing").over(cross_day_window)
    )
    daily_versions = daily_summaries.withColumn(
        "versions", is_new_version.cast("int") + F.col("changes")
    ).select(
        *item_day_key,
        (F.sum("versions").over(cross_day_window) - F.col("changes")).alias(
            "opening_version"
        ),
        F.sum("versions").over(Window.partitionBy(*item_key)).alias("last_version"),
    )
    version_no = (
        (F.col("opening_version") + F.col("run")).cast("int").alias("version_no")
    )
    return (
        runs.join(daily_versions, item_day_key)
        .select(
            *item_key,
            version_no,
            "content.*",
            "first_seen",
            "last_seen",
            "polls",
            "last_version",
        )
        .groupBy(*item_key, "version_no", "pub_date", "description")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("polls").alias("poll_count"),
            F.bool_or(F.col("version_no") == F.col("last_version")).alias("is_current"),
        )
    )


def feed_retention_stats(entries: DataFrame) -> DataFrame:
    """Compare item retention time with the polling interval for each source, to help tune polling schedules.

    Items seen in only one poll indicate that others are being missed between polls.
    """
    fetch_seconds = F.unix_seconds("fetched_at")
    poll_items = materialize(
        _entries_with_guid(entries)
        .select("news_src", "guid", fetch_seconds.alias("time"))
        .distinct()
    )
    item_stats = poll_items.groupBy("news_src", "guid").agg(
        F.count("*").alias("polls"), F.expr("(max(time) - min(time)) DIV 60 AS stay")
    )
    retention_stats = item_stats.groupBy("news_src").agg(
        F.count("*").alias("item_count"),
        F.median("stay").alias("median_stay_minutes"),
        F.avg((F.col("polls") == 1).cast("int")).alias("seen_once_share"),
    )
    poll_stats = (
        poll_items.select("news_src", "time")
        .distinct()
        .groupBy("news_src")
        .agg(
            F.count("*").alias("poll_count"),
            F.expr(
                "try_divide(max(time) - min(time), 60 * (count(*) - 1)) AS mean_poll_minutes"
            ),
        )
    )
    return poll_stats.join(retention_stats, "news_src")
