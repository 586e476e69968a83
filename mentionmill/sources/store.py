"""Versioned Parquet tables, updated by writing new folders and publishing a manifest of the current ones.

Overwriting Parquet in place exposes partial writes to readers and loses the old rows if the job
fails. Instead, each change is written to a new folder, and a small manifest file lists each table's
folders. This makes commits atomic across tables. Stored data is never deleted:
``superseded_paths`` lists the paths that a retention job can remove.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.operators.partitioning import repartition_for_write
from mentionmill.session import limit_listing_tasks, run_concurrently
from mentionmill.sources.folder import Folder
from mentionmill.tables import Table

VERSIONS_DIR = "_versions"

# Pass a callable if building the DataFrame triggers Spark jobs, so they run concurrently with the other writes.
Rows = DataFrame | Callable[[], DataFrame]


class ConcurrentModificationError(RuntimeError):
    """Another job modified the store after this job opened it, so this job's results may be stale."""


@dataclass(frozen=True)
class Change:
    """A pending write: the rows to add to a table and which existing rows they replace."""

    table: Table
    rows: Rows | None
    replaces_all: bool = False
    replaced_dates: frozenset[date] = frozenset()


def append(table: Table, rows: Rows) -> Change:
    return Change(table, rows)


def overwrite(table: Table, rows: Rows) -> Change:
    return Change(table, rows, replaces_all=True)


def clear(table: Table) -> Change:
    """Return a change that truncates the table, creating it if it does not exist."""
    return Change(table, None, replaces_all=True)


def overwrite_partitions(table: Table, rows: Rows, dates: Iterable[date]) -> Change:
    """Return a change that overwrites the given date partitions, including those with no new rows."""
    return Change(table, rows, replaced_dates=frozenset(dates))


def _version_file_name(state: Mapping[str, Any]) -> str:
    return f"{state['version']:010d}.json"


def _partition_names(table: Table, dates: Iterable[date]) -> tuple[str, ...]:
    return tuple(f"/{table.date_column}={day.isoformat()}" for day in dates)


class Store:
    """A snapshot of the tables under one folder, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, folder: str):
        limit_listing_tasks(spark)
        self.spark = spark
        self._folder = Folder(spark, folder)
        self.url = self._folder.url
        self._state: dict[str, Any] = {
            "version": 0,
            "folders": {},
            "attached": {},
            "marks": {},
        }
        if latest_manifest := self._folder.last_name(f"{VERSIONS_DIR}/*.json"):
            self._state = json.loads(
                self._folder.read_text(f"{VERSIONS_DIR}/{latest_manifest}")
            )

    def exists(self, table: Table) -> bool:
        return (
            table.name in self._state["folders"]
            or table.name in self._state["attached"]
        )

    def is_clear(self, table: Table) -> bool:
        """Return True if nothing has been written or attached to the table since it was created or truncated."""
        return not self.folders(table) and not self.attachment(table)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that a job committed with its data, such as a high-water mark."""
        return self._state["marks"].get(name, default)

    def folders(self, table: Table) -> list[str]:
        """Return the table's current folders, as ``<table>/write=<id>[/<date column>=<date>]``."""
        return self._state["folders"].get(table.name, [])

    def attachment(self, table: Table) -> str | None:
        return self._state["attached"].get(table.name)

    def read(self, table: Table, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table. With ``dates``, read only those partitions plus any attached rows with a null date."""
        folders, date_filter = self.folders(table), F.lit(True)
        if dates is not None:
            if not all(f"/{table.date_column}=" in folder for folder in folders):
                raise ValueError(
                    f"{table.name} was stored without dates; export it and set it up anew"
                )
            dates = list(dates)
            date_col = F.col(table.date_column)
            partition_suffixes = _partition_names(table, dates)
            date_filter = date_col.isin(dates) | date_col.isNull()
            folders = [
                folder for folder in folders if folder.endswith(partition_suffixes)
            ]
        df = self._read_folders(table, folders)
        if attached_url := self.attachment(table):
            df = df.unionByName(
                self.spark.read.schema(table.schema)
                .parquet(attached_url)
                .filter(date_filter)
            )
        return df

    def attach(self, paths: Mapping[str, str]) -> None:
        """Register existing Parquet paths, keyed by table name, as table data without copying or modifying them."""
        urls = {name: Folder(self.spark, path).url for name, path in paths.items()}
        self._publish(attached={**self._state["attached"], **urls})

    def commit(
        self, *changes: Change, marks: Mapping[str, Any] | None = None
    ) -> Commit:
        """Write the changes concurrently, then publish them atomically together with ``marks``."""
        new_folders = run_concurrently(
            self.spark, *(partial(self._write, change) for change in changes)
        )
        folders = dict(self._state["folders"])
        attached = dict(self._state["attached"])
        written_folders: dict[str, list[str]] = {}
        for change, added_folders in zip(changes, new_folders):
            name = change.table.name
            if change.replaces_all:
                folders.pop(name, None)
                attached.pop(name, None)
            elif change.replaced_dates and name in attached:
                raise ValueError(
                    f"Dates cannot be replaced in the attached data of {name}"
                )
            replaced_suffixes = _partition_names(change.table, change.replaced_dates)
            folders[name] = [
                folder
                for folder in folders.get(name, [])
                if not folder.endswith(replaced_suffixes)
            ] + added_folders
            written_folders[name] = written_folders.get(name, []) + added_folders
        self._publish(
            folders=folders,
            attached=attached,
            marks={**self._state["marks"], **(marks or {})},
        )
        return Commit(self, written_folders)

    def superseded_paths(self) -> list[str]:
        """List old manifests and overwritten or uncommitted data folders. Only call while no job is writing."""
        latest_manifest = _version_file_name(self._state)
        superseded = [
            f"{VERSIONS_DIR}/{name}"
            for name in self._folder.names(VERSIONS_DIR)
            if name < latest_manifest
        ]
        for table_name, folders in self._state["folders"].items():
            active_folders = set(folders)
            active_parents = {folder.rpartition("/")[0] for folder in active_folders}
            for write_folder in (
                f"{table_name}/{name}" for name in self._folder.names(table_name)
            ):
                if write_folder in active_parents:
                    superseded += [
                        partition
                        for partition in self._partitions(write_folder)
                        if partition not in active_folders
                    ]
                elif write_folder not in active_folders:
                    superseded.append(write_folder)
        return [f"{self.url}/{folder}" for folder in superseded]

    def _write(self, change: Change) -> list[str]:
        if change.rows is None:
            return []
        table = change.table
        folder = f"{table.name}/write=v{self._state['version'] + 1}-{uuid4().hex[:8]}"
        df = change.rows if isinstance(change.rows, DataFrame) else change.rows()
        df = df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            )
        )
        if table.date_column is None:
            df.write.parquet(f"{self.url}/{folder}")
            return [folder]
        repartition_for_write(df, table.date_column).write.partitionBy(
            table.date_column
        ).parquet(f"{self.url}/{folder}")
        return self._partitions(folder)

    def _partitions(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in self._folder.names(folder) if "=" in name
        ]

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            null_columns = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            )
            return self.spark.range(0).selectExpr(*null_columns).limit(0)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", f"{self.url}/{table.name}"
        )
        return reader.parquet(*(f"{self.url}/{folder}" for folder in folders)).select(
            *table.columns
        )

    def _publish(self, **parts: Any) -> None:
        state = {**self._state, **parts, "version": self._state["version"] + 1}
        try:
            self._folder.publish_text(
                f"{VERSIONS_DIR}/{_version_file_name(state)}",
                json.dumps(state, indent=1),
            )
        except FileExistsError as exc:
            raise ConcurrentModificationError(
                f"{self.url} was changed by another job; run this one again"
            ) from exc
        self._state = state


@dataclass(frozen=True)
class Commit:
    """The folders written by one commit, keyed by table name."""

    store: Store
    folders: Mapping[str, list[str]]

    def rows(self, table: Table) -> DataFrame:
        """Read back the rows that this commit wrote to a table."""
        return self.store._read_folders(table, self.folders.get(table.name, []))
