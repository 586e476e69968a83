"""Curated reference tables: sources, entity types, synonyms and exceptions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.tables import ENTITY_TYPES, EXCEPTIONS, SOURCES, SYNONYMS, Table


class TableSource(Protocol):
    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class Rules:
    """Lazily loaded curated tables from a warehouse or an export.

    Rules are case-insensitive, so their names are normalized to uppercase. Whitespace is never trimmed.
    """

    tables: TableSource
    added_before: datetime | None = None

    def as_of(self, cutoff: datetime) -> Rules:
        """Return a copy that excludes synonyms and exceptions added at or after ``cutoff``."""
        return replace(self, added_before=cutoff)

    @cached_property
    def sources(self) -> DataFrame:
        return self.tables.read(SOURCES)

    @cached_property
    def entity_types(self) -> DataFrame:
        return self.tables.read(ENTITY_TYPES)

    @cached_property
    def synonyms(self) -> DataFrame:
        """One (entity_name, target_name) row per rule. Rules that differ only in case produce duplicates."""
        name_columns = F.upper("synonym_nm").alias("entity_name"), F.upper(
            "entity_nm"
        ).alias("target_name")
        return self._in_force(SYNONYMS).select(*name_columns)

    @cached_property
    def exceptions(self) -> DataFrame:
        """One (entity_name, entity_type_id) row per rule."""
        return self._in_force(EXCEPTIONS).select(
            F.upper("entity_name").alias("entity_name"), "entity_type_id"
        )

    def _in_force(self, table: Table) -> DataFrame:
        rules = self.tables.read(table)
        return (
            rules
            if self.added_before is None
            else rules.filter(F.col("load_time") < self.added_before)
        )
