"""Read-only access to exported tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mentionmill.sources.folder import Folder
from mentionmill.tables import Table


@dataclass(frozen=True)
class Export:
    """A folder containing one Parquet file or folder, ``<table>.parquet``, per exported table."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Folder(self.spark, self.folder).holds(f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))
