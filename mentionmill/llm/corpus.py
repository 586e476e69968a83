"""Corpus table access, and the document, word and intermediate-result conventions shared by all operators."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# In Spark regular expressions, as in ``bytes.split``, whitespace is the space character and U+0009 to U+000D.
WORD = r"\S+"
# Maximum size of a vocabulary file that is broadcast to executors.
MAX_VOCABULARY_BYTES = 32 * 1024 * 1024


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Split text into words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text. Null text yields 0."""
    return F.size(words(text)).cast("bigint")


def lower_hex(value: Column | str) -> Column:
    """Format a number or binary value as lower-case hexadecimal."""
    return F.translate(F.hex(value), "ABCDEF", "abcdef")


def document_key() -> Column:
    """Build a join key that distinguishes documents with duplicate or null ids. Struct field equality is null-safe."""
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def pack_documents(
    documents: DataFrame, columns: Sequence[str] = ("*",), **extra_cols: Column
) -> DataFrame:
    """Nest ``columns`` in a ``document`` struct to avoid name collisions with the added ``extra_cols``."""
    return documents.select(
        F.struct(*columns).alias("document"),
        *(c.alias(name) for name, c in extra_cols.items()),
    )


def unpack_documents(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Flatten the ``document`` struct. A non-null ``new_text`` replaces the text and updates ``n_chars`` if present."""
    document = F.col("document")
    if new_text is not None:
        df, document_schema = (
            df.select(document, new_text.alias("new_text")),
            df.schema["document"].dataType,
        )
        document = document.withField("text", F.coalesce("new_text", "document.text"))
        if "n_chars" in document_schema.names:
            length = F.length("new_text").cast(document_schema["n_chars"].dataType)
            document = document.withField(
                "n_chars", F.coalesce(length, "document.n_chars")
            )
    return df.select(document.alias("document")).select("document.*")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def read_vocabulary(path: str | Path) -> bytes:
    """Read a vocabulary file, raising if it is too large to broadcast. Executors do not need access to the file."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()
