"""Queries that land, parse and stage an export's feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmill.analytics import feed_health
from mentionmill.functions.dates import now, utc_date
from mentionmill.operators import feeds
from mentionmill.operators.tagging import gazetteer_tagger
from mentionmill.plans import staging
from mentionmill.sources.export import Export
from mentionmill.sources.landing import TrialLanding, archive, read_landing
from mentionmill.sources.scratch import new_scratch_path
from mentionmill.sources.store import Store, append
from mentionmill.tables import (
    FEED_FILES,
    GAZETTEER,
    REJECTED_FEEDS,
    SOURCES,
    STAGE,
    TRACED_STAGE,
)


def _read_feed_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feeds.parse_feeds(
        feeds.to_binary_files(Export(spark, sf_dir).read(FEED_FILES))
    )


def feed_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per item in each well-formed feed, with its raw ID, date and text."""
    items = feeds.items(_read_feed_entries(spark, sf_dir))
    return items.select(
        "file_name", "item_no", "news_src", "guid", "pub_date", "description"
    )


def feed_pubdates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's publication timestamp and UTC date, or nulls if the date cannot be parsed."""
    items = feeds.items(_read_feed_entries(spark, sf_dir))
    return items.select(
        "file_name",
        "item_no",
        "news_datetime",
        utc_date("news_datetime").alias("news_date"),
    )


def feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine files and items that cannot be staged, with their raw content, and return the rejection reasons."""
    rejects = feeds.filter_rejected_entries(
        _read_feed_entries(spark, sf_dir)
    ).withColumn("load_time", now())
    commit = Store(spark, new_scratch_path(spark, "quarantine")).commit(
        append(REJECTED_FEEDS, rejects)
    )
    return commit.rows(REJECTED_FEEDS).select("file_name", "item_no", "reason", "guid")


def feed_item_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and valid items per feed file."""
    return feeds.count_items(_read_feed_entries(spark, sf_dir))


def feed_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the feeds to a landing folder and return its file inventory."""
    export = Export(spark, sf_dir)
    landing = TrialLanding.holding(export.read(FEED_FILES))
    return feed_health.build_file_inventory(
        read_landing(spark, landing.url), export.read(SOURCES)
    )


def feeds_to_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the landed feeds using the gazetteer tagger and return the staged rows."""
    export = Export(spark, sf_dir)
    stage_folder = new_scratch_path(spark, "stage")
    landing = TrialLanding.holding(export.read(FEED_FILES))
    staging.stage_landing(
        spark,
        landing.url,
        stage_folder,
        gazetteer_tagger(export.read(GAZETTEER)),
        landing.delete,
    )
    return Store(spark, stage_folder).read(STAGE).drop("load_date")


def feed_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage and archive the landed feeds, then report each file's location and staging output."""
    export = Export(spark, sf_dir)
    stage_folder = new_scratch_path(spark, "stage")
    landing_url = TrialLanding.holding(export.read(FEED_FILES)).url
    archive_url = new_scratch_path(spark, "archive")
    quarantine_url = new_scratch_path(spark, "quarantine")
    tagger = gazetteer_tagger(export.read(GAZETTEER))
    staging.stage_landing(
        spark,
        landing_url,
        stage_folder,
        tagger,
        archive(landing_url, archive_url, quarantine_url),
    )
    folders = {
        "landing": landing_url,
        "archive": archive_url,
        "quarantine": quarantine_url,
    }
    files_by_location = {
        name: read_landing(spark, folder) for name, folder in folders.items()
    }
    return feed_health.locate_files(
        files_by_location, Store(spark, stage_folder).read(TRACED_STAGE)
    )


def feed_poll_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new items per poll and flag polls where all of a feed's items were replaced."""
    return feed_health.poll_yield(_read_feed_entries(spark, sf_dir))


def feed_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps longer than six hours in which a registered source delivered no usable feed."""
    return feed_health.outages(
        feeds.count_items(_read_feed_entries(spark, sf_dir)),
        Export(spark, sf_dir).read(SOURCES),
    )


def feed_item_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's change history, with one row per version of its text and date."""
    return feed_health.item_versions(_read_feed_entries(spark, sf_dir))


def feed_poll_cadence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each source is polled often enough for its feed's item retention time."""
    return feed_health.feed_retention_stats(_read_feed_entries(spark, sf_dir))
