"""Warehouse setup, curated table updates, and catalog registration of tables and report views."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import partial
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.functions.dates import DEFAULT_ZONE, now
from mentionmill.operators import quality
from mentionmill.operators.conform import with_news_date
from mentionmill.operators.reports import LATEST_DATE_VIEW, REPORT_VIEWS
from mentionmill.operators.rules import Rules, TableSource
from mentionmill.session import run_concurrently
from mentionmill.sources import catalog
from mentionmill.sources.export import Export
from mentionmill.sources.scratch import new_scratch_path
from mentionmill.sources.store import (
    Change,
    Commit,
    Store,
    append,
    clear,
    overwrite,
    overwrite_partitions,
)
from mentionmill.tables import (
    CURATED_TABLES,
    DATED_LINKS,
    ENTITY,
    ENTITY_TYPES,
    FEED_LOG,
    LINKS,
    MART_TABLES,
    MENTION_STATS,
    MODEL_TABLES,
    NEWS,
    REJECTED_FEEDS,
    REJECTED_STAGE_ROWS,
    REJECTED_TEXTS,
    STAGE,
    Table,
)

WAREHOUSE_TABLES = (*CURATED_TABLES, STAGE, NEWS, ENTITY, DATED_LINKS, *MART_TABLES)

# Entity types emitted by the taggers, used as defaults when none are seeded from a source.
STANDARD_ENTITY_TYPES = [("LOC", "Place"), ("ORG", "Organisation"), ("PER", "Person")]

DEFAULT_DATABASE = "mentionmill"
# Sandbox runs and ad hoc statements use a separate database so they never repoint a dashboard's tables.
SANDBOX_DATABASE = "mentionmill_trial"


class Warehouse(Store):
    """Store for the staging table, news, entities, links, marts and curated rules."""

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def rules(self) -> Rules:
        return Rules(self)

    def has(self, table: Table) -> bool:
        """Return whether the table has rows to seed another warehouse with. Mirrors ``Export.has``."""
        return not self.is_clear(table)

    def serve(self, database: str = DEFAULT_DATABASE) -> None:
        """Register the tables and both report views in a catalog database without modifying the warehouse.

        All sessions sharing the catalog can query them and see each other's commits.
        """
        location = catalog.to_sql_literal(f"{self.url}/_catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}"
        )
        self._publish_tables(database, WAREHOUSE_TABLES)
        for view, query in REPORT_VIEWS.items():
            catalog.define_view(
                self, database, view, query.format(database=f"`{database}`")
            )
        self.spark.sql(
            f"COMMENT ON DATABASE `{database}` IS {catalog.to_sql_literal(self.url)}"
        )

    def commit(
        self, *changes: Change, marks: Mapping[str, Any] | None = None
    ) -> Commit:
        commit = super().commit(*changes, marks=marks)
        if changed_tables := [
            table for table in WAREHOUSE_TABLES if table.name in commit.folders
        ]:
            for database in catalog.find_databases_by_comment(self.spark, self.url):
                self._publish_tables(database, changed_tables)
        return commit

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the rows written after ``version``. Version 0 reads the whole table."""
        new_folders = [
            folder
            for folder in self.folders(table)
            if int(re.search(r"/write=v(\d+)", folder)[1]) > version
        ]
        return self._read_folders(table, new_folders) if version else self.read(table)

    def folders_per_date(self, table: Table) -> Counter[date]:
        """Count the folders in each non-null date partition of a table."""
        partition_values = (folder.rpartition("=")[2] for folder in self.folders(table))
        return Counter(
            date.fromisoformat(value)
            for value in partition_values
            if value != catalog.NULL_PARTITION
        )

    def _publish_tables(self, database: str, tables: Collection[Table]) -> None:
        run_concurrently(
            self.spark,
            *(partial(catalog.publish, self, database, table) for table in tables),
        )
        if MENTION_STATS in tables:
            latest = max(self.folders_per_date(MENTION_STATS), default="")
            catalog.define_view(
                self,
                database,
                LATEST_DATE_VIEW,
                f"SELECT try_cast('{latest}' AS DATE) AS latest_date",
            )


def get_time_zone(store: Store) -> str:
    """Return the time zone the warehouse uses to derive news dates."""
    return store.mark("zone", DEFAULT_ZONE)


def read_model(source: TableSource) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the news, entity and link tables from a warehouse or an export."""
    news, entity, links = (source.read(table) for table in MODEL_TABLES)
    return news, entity, links


def _read_seed_rows(source: TableSource, table: Table) -> DataFrame:
    return (
        with_news_date(source.read(LINKS), source.read(NEWS))
        if table == DATED_LINKS
        else source.read(table)
    )


def set_up_warehouse(
    spark: SparkSession,
    folder: str,
    source: Export | Warehouse | None = None,
    zone: str | None = None,
    database: str | None = DEFAULT_DATABASE,
    seeded: Collection[Table] = WAREHOUSE_TABLES,
) -> Warehouse:
    """Create and register the tables, seeding from ``source`` those in ``seeded`` that were never populated.

    Idempotent: a rerun preserves existing data and does not reseed a staging table that a load has
    truncated. The time zone (UTC by default) is fixed on the first run.
    """
    warehouse = Warehouse(spark, folder)
    zone = ZoneInfo(zone or get_time_zone(warehouse)).key
    if warehouse.exists(NEWS) and zone != get_time_zone(warehouse):
        raise ValueError(
            f"This warehouse dates its news in {get_time_zone(warehouse)}; rebuild it to change that"
        )
    already_seeded = list(warehouse.mark("seeded_tables", []))
    changes = []
    for table in WAREHOUSE_TABLES:
        if (
            source
            and table in seeded
            and source.has(table)
            and warehouse.is_clear(table)
            and table.name not in already_seeded
        ):
            changes.append(append(table, _read_seed_rows(source, table)))
            already_seeded.append(table.name)
        elif not warehouse.exists(table) and table == ENTITY_TYPES:
            changes.append(
                append(
                    table, spark.createDataFrame(STANDARD_ENTITY_TYPES, table.schema)
                )
            )
        elif not warehouse.exists(table):
            changes.append(clear(table))
    if changes:
        warehouse.commit(
            *changes, marks={"seeded_tables": already_seeded, "zone": zone}
        )
    if database:
        warehouse.serve(database)
    return warehouse


def upsert_curated_rows(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    replace: bool = False,
    check_widths: bool = True,
) -> None:
    """Upsert rows into a curated table by key. With ``replace``, also delete all other rows.

    Unchanged rules keep their load time. A constraint violation raises ``ValueError`` and nothing is written.
    """
    constraints = quality.constraints_of(table)
    existing = warehouse.read(table)
    data_columns = [column for column in table.columns if column != "load_time"]
    merged = (
        updates.select(
            *data_columns, now().alias("load_time"), F.lit(True).alias("is_given")
        )
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*data_columns)
        .agg(
            F.min("load_time").alias("load_time"),
            F.bool_or("is_given").alias("is_given"),
        )
        .filter("is_given")
        .select(*table.columns)
    )
    if not replace:
        merged = merged.unionByName(
            existing.join(updates, list(constraints.key), "left_anti")
        )
    failed_checks = quality.audit_rows(merged, constraints, warehouse).filter(
        "violations > 0"
    )
    failed_checks = (
        failed_checks
        if check_widths
        else failed_checks.filter("check_name != 'too_long'")
    )
    if violations := dict(failed_checks.select("check_name", "violations").collect()):
        raise ValueError(
            f"The rows for {table.name} break its constraints: {violations}"
        )
    warehouse.commit(overwrite(table, merged))


def compact_tables(warehouse: Warehouse, max_folders: int = 24) -> None:
    """Compact date partitions and unpartitioned tables with more than ``max_folders`` folders (one per load)."""
    changes = []
    for table in (NEWS, DATED_LINKS):
        if dates := [
            day
            for day, count in warehouse.folders_per_date(table).items()
            if count > max_folders
        ]:
            changes.append(
                overwrite_partitions(table, warehouse.read(table, dates), dates)
            )
    for table in (
        ENTITY,
        FEED_LOG,
        REJECTED_FEEDS,
        REJECTED_TEXTS,
        REJECTED_STAGE_ROWS,
    ):
        if len(warehouse.folders(table)) > max_folders:
            changes.append(overwrite(table, warehouse.read(table).hint("rebalance")))
    if changes:
        warehouse.commit(*changes)


def export_tables(warehouse: Warehouse, folder: str) -> Export:
    """Write the warehouse's tables to a new folder as plain Parquet."""
    export = Export(warehouse.spark, folder)
    for table in WAREHOUSE_TABLES:
        warehouse.read(table).write.parquet(export.path(table))
    return export


def create_sandbox_warehouse(
    export: Export, tables: Iterable[Table] = (*CURATED_TABLES, *MODEL_TABLES)
) -> Warehouse:
    """Create a warehouse in scratch space that references the export's tables without copying or modifying them."""
    warehouse = Warehouse(export.spark, new_scratch_path(export.spark, "warehouse"))
    warehouse.attach({table.name: export.path(table) for table in tables})
    return warehouse
