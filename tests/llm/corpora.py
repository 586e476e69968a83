"""Small test corpora. All texts in this directory are synthetic, and some are intentionally malformed."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows

DOCUMENT_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key document size root fingerprint starts new_text origin shard lot copy ids head score position".split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "Two WORDS"]
EDGE_CASE_TEXTS += [
    "ÉCOLE école ΣΑΣ İ",
    "a\u00a0b\u2003c\x1cd\x85e \x00",
    "😀 e\u0301 中文",
]


def make_document_table(records):
    """Build an Arrow table from (doc_id, text, lang, source) tuples; omitted trailing values are null."""
    row_dicts = [
        dict(
            zip(DOCUMENT_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, DOCUMENT_SCHEMA)


def make_documents_df(spark, records, num_partitions=3):
    """Build a documents DataFrame, adding ``CONFLICTING_COLUMNS`` and a column with a dot in its name."""
    extra_cols = {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "a.b")}
    return (
        spark.createDataFrame(make_document_table(records))
        .withColumns(extra_cols)
        .repartition(num_partitions)
    )


def read_documents(folder):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed, count, syllables=("ka", "lo", "mi", "ne", "su", "ta", "vor", "rin")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
    )


def assert_matches_sql(result_df, folder, table, sql):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = conn.sql(sql)
        assert_same_rows(rows(result_df, *expected.columns), expected.fetchall())
