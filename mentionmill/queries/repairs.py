"""Sandbox runs of the historical data repair jobs against an export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mentionmill.functions.dates import DEFAULT_ZONE
from mentionmill.models.labels import extend_gazetteer
from mentionmill.operators.tagging import gazetteer_tagger
from mentionmill.plans import marts, processing, repairs
from mentionmill.plans.warehouse import Warehouse, create_sandbox_warehouse
from mentionmill.sources.export import Export
from mentionmill.sources.landing import TrialLanding
from mentionmill.sources.scratch import new_scratch_path
from mentionmill.tables import (
    CURATED_TABLES,
    FEED_FILES,
    GAZETTEER,
    LABELED_TEXTS,
    MODEL_TABLES,
    STAGE,
)


def quarantine_reload(
    spark: SparkSession, sf_dir: str, today: date = date(2024, 3, 14)
) -> DataFrame:
    """Register unknown staged sources, reload quarantined rows and report the recovered rows by date and source."""
    warehouse = create_sandbox_warehouse(
        Export(spark, sf_dir), (*CURATED_TABLES, STAGE, *MODEL_TABLES)
    )
    marts.build_marts(warehouse)
    warehouse = processing.process_stage(spark, warehouse.url, today)
    reloaded = repairs.reload_quarantine(
        spark, warehouse.url, today, repairs.find_unlisted_sources(warehouse)
    )
    return repairs.build_quarantine_report(reloaded)


def _rebuild_from_export(
    export: Export, today: date, zone: str
) -> tuple[str, Warehouse]:
    archive_url = TrialLanding.holding(export.read(FEED_FILES)).url
    folder = new_scratch_path(export.spark, "warehouse")
    tagger = gazetteer_tagger(export.read(GAZETTEER))
    return archive_url, repairs.rebuild(
        export.spark, archive_url, folder, today, zone, tagger=tagger, rules=export
    )


def warehouse_rebuild(
    spark: SparkSession,
    sf_dir: str,
    today: date = date(2024, 3, 15),
    zone: str = "Europe/Moscow",
) -> DataFrame:
    """Rebuild a warehouse from raw feeds with news dates in ``zone`` and return all statistics with entity names."""
    _, warehouse = _rebuild_from_export(Export(spark, sf_dir), today, zone)
    return marts.named_statistics(warehouse)


def archive_retag(
    spark: SparkSession,
    sf_dir: str,
    today: date = date(2024, 3, 14),
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Extend the gazetteer with labelled surface forms, retag the feeds and return the added and removed links."""
    export = Export(spark, sf_dir)
    archive_url, warehouse = _rebuild_from_export(export, today, zone)
    tagger = gazetteer_tagger(
        extend_gazetteer(export.read(GAZETTEER), export.read(LABELED_TEXTS))
    )
    return repairs.retag(spark, archive_url, warehouse.url, tagger, today, zone)
