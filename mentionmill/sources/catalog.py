"""Registers a store's tables in the Spark catalog, so any session sharing the catalog can query them by name.

Each table's files are registered as an external Parquet table, partitioned by write ID and date. A view
named after the table selects the current partitions. Replacing that view atomically switches readers to the
new data, and partition pruning applies to their queries as it does for any other table.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import SparkSession

from mentionmill.sources.store import Store
from mentionmill.tables import Table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_databases_by_comment(spark: SparkSession, comment: str) -> list[str]:
    """List databases with this comment. Avoids ``Catalog.listDatabases``, which runs a Spark job per database."""
    names = (name for (name,) in spark.sql("SHOW DATABASES").collect())
    databases = map(spark.catalog.getDatabase, names)
    return [database.name for database in databases if database.description == comment]


def _parse_partition_spec(folder: str) -> dict[str, str]:
    """Parse a folder path into a mapping of partition columns to SQL literals."""
    values = dict(segment.split("=") for segment in folder.split("/")[1:])
    return {
        column: "NULL" if value == NULL_PARTITION else to_sql_literal(value)
        for column, value in values.items()
    }


def _create_external_table(
    store: Store, database: str, table: Table, url: str, definition: str
) -> str:
    qualified_name = (
        f"`{database}`.{table.name}_files_{sha256(url.encode()).hexdigest()[:12]}"
    )
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} {definition} LOCATION {to_sql_literal(url)}"
    )
    return qualified_name


def _register_table_folders(store: Store, database: str, table: Table) -> str:
    """Register the table's current folders as partitions and return a FROM clause that selects only those."""
    partitions = [_parse_partition_spec(folder) for folder in store.folders(table)]
    definition = f"({table.schema}, write string) USING parquet PARTITIONED BY ({', '.join(partitions[0])})"
    external_table = _create_external_table(
        store, database, table, f"{store.url}/{table.name}", definition
    )
    specs = (
        ", ".join(f"{column} = {value}" for column, value in partition.items())
        for partition in partitions
    )
    store.spark.sql(
        f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in specs)}"
    )
    if table.date_column is None:
        return f"{external_table} WHERE write IN ({', '.join(partition['write'] for partition in partitions)})"
    dates_by_write = defaultdict(list)
    for partition in partitions:
        dates_by_write[partition["write"]].append(partition[table.date_column])
    partition_keys = ", ".join(
        f"concat_ws('/', {write_id}, {day})"
        for write_id, days in dates_by_write.items()
        for day in days
    )
    return f"{external_table} WHERE write IN ({', '.join(dates_by_write)}) AND concat_ws('/', write, {table.date_column}) IN ({partition_keys})"


def publish(store: Store, database: str, table: Table) -> None:
    """Create or update the view ``<database>.<table>`` to expose the table's current rows."""
    sources = (
        [_register_table_folders(store, database, table)]
        if store.folders(table)
        else []
    )
    if attached_url := store.attachment(table):
        sources.append(
            _create_external_table(
                store, database, table, attached_url, f"({table.schema}) USING parquet"
            )
        )
    union_query = " UNION ALL ".join(
        f"SELECT {', '.join(table.columns)} FROM {source}" for source in sources
    )
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in table.columns.items()
    )
    define_view(
        store, database, table.name, union_query or f"SELECT {null_columns} LIMIT 0"
    )


def define_view(store: Store, database: str, view_name: str, query: str) -> None:
    """Create a view or alter it in place. ``CREATE OR REPLACE`` would make it briefly unavailable to readers."""
    qualified_name = f"`{database}`.{view_name}"
    store.spark.sql(
        f"{'ALTER' if store.spark.catalog.tableExists(qualified_name) else 'CREATE'} VIEW {qualified_name} AS {query}"
    )
