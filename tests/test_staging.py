"""Test ingestion of landed files into the staging table. The malformed feeds are synthetic test data."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest
from mentionmill.queries import feeds as queries
from mentionmill.tables import FEED_FILES, GAZETTEER, STAGE
from tests.brute_force import (
    parse_fetch_time,
    parse_items,
    parse_source,
    build_stage_rows,
)
from tests.support import assert_same_rows, feed, item, read_export, rows

FILES = {
    "1_AAA.xml": feed(item(description="в Москве"), item(guid=None)),
    "2_AAA.xml": "",
    "3_AAA.xml": "<rss>",
}


def list_file_names(directory):
    return sorted(
        path.name for path in Path(str(directory).removeprefix("file:")).iterdir()
    )


def test_landed_files_match_feeds_byte_for_byte(spark, export):
    tables = read_export(export)
    known_sources = dict(tables["ref_news_src"])
    expected = [
        (
            name,
            parse_source(name),
            parse_fetch_time(name),
            parse_source(name) in known_sources,
            len(body),
            hashlib.sha256(body).hexdigest(),
        )
        for name, body in (
            (name, document.encode()) for name, document in tables["feed_files"]
        )
    ]
    assert_same_rows(rows(queries.feed_landing(spark, export)), expected)


def test_stages_all_entity_names_from_valid_items(spark, export):
    tables = read_export(export)
    expected = [
        row[:5] for row in build_stage_rows(tables["feed_files"], tables["gazetteer"])
    ]
    assert_same_rows(rows(queries.feeds_to_stage(spark, export)), expected)


def test_every_file_is_archived_or_quarantined(spark, awkward_export):
    tables = read_export(awkward_export)
    staged_counts = Counter(
        row[5] for row in build_stage_rows(tables["feed_files"], tables["gazetteer"])
    )
    expected = [
        (
            name,
            "quarantine" if parse_items(document) is None else "archive",
            len(document.encode()),
            staged_counts[name],
        )
        for name, document in tables["feed_files"]
    ]
    assert_same_rows(rows(queries.feed_archive(spark, awkward_export)), expected)
