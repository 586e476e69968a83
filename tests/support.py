"""Test helpers for building small tables and comparing results."""

import tracemalloc
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mentionmill import tables

EXPORTED_TABLES = (
    tables.FEED_FILES,
    tables.GAZETTEER,
    tables.LABELED_TEXTS,
    tables.STAGE,
    *tables.CURATED_TABLES,
    *tables.MODEL_TABLES,
)
SPAN_TYPE = pa.struct(
    dict(
        start_pos=pa.int32(),
        end_pos=pa.int32(),
        entity_type=pa.string(),
        entity_nm=pa.string(),
    )
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    tables.LABELED_TEXTS.columns["spans"]: pa.list_(SPAN_TYPE),
}


def parse_utc(text):
    """The UTC instant written as ``2024-03-11 09:05``."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table, records):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row)) for row in records], schema
    )


def make_df(spark, table, records):
    """Create a DataFrame with the table's schema, filling missing trailing values with null."""
    return spark.createDataFrame(make_arrow_table(table, records))


def write_export(export_dir, **rows_by_table):
    """Write a Parquet export from rows keyed by table name. All other tables are written empty."""
    Path(export_dir).mkdir(parents=True, exist_ok=True)
    for table in EXPORTED_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            f"{export_dir}/{table.name}.parquet",
        )
    return str(export_dir)


def _to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def read_export(export_dir):
    """Read each exported table as a list of tuples, keyed by table name."""
    return {
        table.name: _to_tuples(
            pq.read_table(
                f"{export_dir}/{table.name}.parquet", columns=list(table.columns)
            )
        )
        for table in EXPORTED_TABLES
    }


def rows(df, *columns):
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def _non_float_key(row):
    return [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = sorted(actual, key=_non_float_key), sorted(
        expected, key=_non_float_key
    )
    actual_counts, expected_counts = (
        Counter(tuple(_non_float_key(row)) for row in side)
        for side in (actual, expected)
    )
    surplus = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not surplus and not missing, f"surplus {surplus}, missing {missing}"
    for actual_row, expected_row in zip(actual, expected):
        float_pairs = [
            (a, b) for a, b in zip(actual_row, expected_row) if isinstance(a, float)
        ]
        assert all(
            a == pytest.approx(b, rel=1e-9, abs=1e-12) for a, b in float_pairs
        ), (actual_row, expected_row)


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each Spark stage that ran in the block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    ids = {
        stage
        for job in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages += [
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in ids
        if tracker.getStageInfo(stage)
    ]


def count_shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak Python memory allocation in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_sql(export_dir, sql):
    """Run a DuckDB query against an export and return the column names and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for table in EXPORTED_TABLES:
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{export_dir}/{table.name}.parquet'"
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, export_dir, sql):
    columns, expected = run_sql(export_dir, sql)
    assert_same_rows(rows(df, *columns), expected)


def item(guid="g", pub_date="Mon, 11 Mar 2024 09:05:00 GMT", description="text"):
    """Build the XML for an RSS item, omitting child elements whose value is None."""
    children = {"guid": guid, "pubDate": pub_date, "description": description}
    return (
        "<item>"
        + "".join(
            f"<{tag}>{text}</{tag}>"
            for tag, text in children.items()
            if text is not None
        )
        + "</item>"
    )


def feed(*items):
    return f"<rss><channel>{''.join(items)}</channel></rss>"
