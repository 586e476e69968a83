"""Build and parse landed feed file names: ``<fetch time in epoch seconds>_<source code>.xml``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def feed_file_name(fetch_time: Column | str, source: Column | str) -> Column:
    return F.concat(
        F.unix_seconds(fetch_time).cast("string"), F.lit("_"), source, F.lit(".xml")
    )


def source_code(file_name: Column | str = "file_name") -> Column:
    return F.substring(file_name, -7, 3)


def fetched_at(file_name: Column | str = "file_name") -> Column:
    """Extract the fetch timestamp from the file name, or null if it has no timestamp prefix."""
    return F.timestamp_seconds(F.substring_index(file_name, "_", 1).try_cast("bigint"))
