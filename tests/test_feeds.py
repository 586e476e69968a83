"""Tests for feed parsing and polling metrics. The malformed feeds are synthetic test data."""

import tracemalloc
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean, median

import pyarrow as pa
import pytest

from mentionmill.functions.dates import parse_publication_timestamp
from mentionmill.operators import feeds
from mentionmill.queries import feeds as queries
from mentionmill.session import BATCH_BYTES, BATCH_BYTES_SETTING
from tests.brute_force import (
    parse_fetch_time,
    parse_pub_date,
    parse_items,
    parse_source,
)
from tests.support import (
    assert_same_rows,
    parse_utc,
    feed,
    item,
    read_export,
    rows,
    measure_peak_memory,
    write_export,
)

VALID_DATES = {
    "Mon, 11 Mar 2024 09:05:00 +0300": "2024-03-11 06:05",
    "\n  fri, 11 MARCH 2024 9:05 -03:30\t": "2024-03-11 12:35",
    "Monday,  1 May 2024  0:00:07 gmt": "2024-05-01 00:00:07",
    "29 Feb 2024 23:59:59": "2024-02-29 23:59:59",
    "1 Jan 1970 00:00 +0030": "1969-12-31 23:30",
    "1 Jan 2024 00:00 -0030": "2024-01-01 00:30",
    "2024-03-11T09:05:00Z": "2024-03-11 09:05",
    "2024-03-11t09:05:00utc": "2024-03-11 09:05",
    "2024-03-11T09:05:00+2300": "2024-03-10 10:05",
    "2024-03-11T09:05:00": "2024-03-11 09:05",
}
INVALID_DATES = [
    None,
    "",
    "{date}",
    "29 Feb 2023 10:00",
    "0 Mar 2024 10:00",
    "11 Mar 24 10:00",
    "11 Marc 2024 10:00",
    "11 Mar 2024 24:00",
    "11 Mar 2024 10:00:60",
    "11 Mar 2024 10:00 EST",
    "11 Mar 2024 10:00 +0399",
    "11 Mar 2024 10:00+0300",
    "Mon 11 Mar 2024 10:00",
    "2024-03-11",
    "2024-03-11 09:05:00",
    "2024-03-11T09:05:00 Z",
    "2024-03-11T09:05:00.5Z",
    "2024-13-11T09:05:00",
    "0000-01-01T00:00:00",
]


def test_parses_rfc822_and_iso8601_dates_and_returns_null_otherwise(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in [*VALID_DATES, *INVALID_DATES]], "text string"
    )
    expected = {
        text: parse_utc(timestamp) for text, timestamp in VALID_DATES.items()
    } | dict.fromkeys(INVALID_DATES)
    assert (
        dict(rows(texts_df.withColumn("instant", parse_publication_timestamp("text"))))
        == expected
    )


def test_item_fields_use_leading_text_of_first_non_namespaced_child(spark, tmp_path):
    document = """<?xml version="1.0" encoding="windows-1251"?>
    <any xmlns:m="urn:m"><item><guid>outside</guid></item>
      <channel>
        <item><m:description>other</m:description><description> я&amp;lt;<![CDATA[<b>]]><br/>rest</description>
          <guid/><guid>second</guid></item>
        <Item/><m:item/><group><item/></group>
      </channel>
      <channel><item><pubdate>wrong case</pubdate><description><b>nested</b></description></item></channel>
    </any>"""
    export = write_export(
        tmp_path, feed_files=[("1_AAA.xml", document), ("2_AAA.xml", feed(item())[:-1])]
    )
    assert sorted(rows(queries.feed_items(spark, export))) == [
        ("1_AAA.xml", 1, "AAA", "", None, " я&lt;<b>"),
        ("1_AAA.xml", 2, "AAA", None, None, ""),
    ]


def test_non_utf8_file_uses_declared_encoding_or_is_rejected(spark):
    body = feed(item(description="Москва"))
    with_declaration = '<?xml version="1.0" encoding="windows-1251"?>' + body
    files = [
        ("1_AAA.xml", with_declaration.encode("cp1251")),
        ("2_AAA.xml", body.encode("cp1251")),
    ]
    entries_df = feeds.parse_feeds(
        spark.createDataFrame(files, "file_name string, content binary")
    )
    assert_same_rows(
        rows(entries_df, "description", "reason"),
        [("Москва", None), (None, "malformed_file")],
    )


def test_rejects_get_first_matching_reason_and_are_counted(spark, tmp_path):
    items = [
        item(guid="", description=" "),
        item(guid=None, description=""),
        item(guid=None, pub_date="junk"),
        item(guid="😀" * 256, pub_date=None),
        item(guid="😀" * 255, pub_date=None),
    ]
    files = [
        ("1_ZZZ.xml", feed(*items)),
        ("2_AAA.xml", ""),
        ("3_AAA.xml", feed(item(description="&"))),
        ("4_AAA.xml", "<a/>"),
    ]
    export = write_export(tmp_path, feed_files=files)
    assert sorted(
        rows(queries.feed_quarantine(spark, export), "file_name", "item_no", "reason")
    ) == [
        ("1_ZZZ.xml", 2, "no_description"),
        ("1_ZZZ.xml", 3, "no_guid"),
        ("1_ZZZ.xml", 4, "long_guid"),
        ("1_ZZZ.xml", 5, "bad_date"),
        ("2_AAA.xml", 0, "malformed_file"),
        ("3_AAA.xml", 0, "malformed_file"),
    ]
    assert sorted(rows(queries.feed_item_counts(spark, export))) == [
        ("1_ZZZ.xml", "ZZZ", True, 5, 1, 4),
        ("2_AAA.xml", "AAA", False, 0, 0, 0),
        ("3_AAA.xml", "AAA", False, 0, 0, 0),
        ("4_AAA.xml", "AAA", True, 0, 0, 0),
    ]


@pytest.fixture(params=["medium_export", "awkward_export"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def polls(export):
    """Return each feed file's name and parsed items, ordered by fetch time."""
    files = sorted(
        read_export(export)["feed_files"],
        key=lambda file: (parse_fetch_time(file[0]), file[0]),
    )
    return [(name, parse_items(document) or []) for name, document in files]


def test_items_and_dates_match_reference_parser(spark, export, polls):
    expected_items = [
        (name, item_no, parse_source(name), *item)
        for name, items in polls
        for item_no, item in enumerate(items, 1)
    ]
    assert_same_rows(rows(queries.feed_items(spark, export)), expected_items)
    timestamps = [
        (name, item_no, parse_pub_date(pub_date))
        for name, item_no, _, _, pub_date, _ in expected_items
    ]
    assert_same_rows(
        rows(queries.feed_pubdates(spark, export)),
        [(*row, row[2] and row[2].date()) for row in timestamps],
    )


def test_poll_yield(spark, export, polls):
    guids_by_source, expected = defaultdict(set), []
    for name, items in polls:
        guids = {guid for guid, _, _ in items if guid}
        seen_guids = guids_by_source[parse_source(name)]
        if guids:
            is_full_turnover = bool(seen_guids) and not guids & seen_guids
            expected.append(
                (
                    name,
                    parse_source(name),
                    parse_fetch_time(name),
                    len(guids),
                    len(guids - seen_guids),
                    is_full_turnover,
                )
            )
        seen_guids |= guids
    assert_same_rows(rows(queries.feed_poll_yield(spark, export)), expected)


def test_outages(spark, export, polls):
    period_bounds = {parse_fetch_time(polls[0][0]), parse_fetch_time(polls[-1][0])}
    expected = []
    for source, _ in read_export(export)["ref_news_src"]:
        source_polls = [
            (parse_fetch_time(name), items)
            for name, items in polls
            if parse_source(name) == source
        ]
        for start, end in pairwise(
            sorted(period_bounds | {time for time, items in source_polls if items})
        ):
            if end - start > timedelta(hours=6):
                expected.append(
                    (
                        source,
                        start,
                        end,
                        sum(start < time < end for time, _ in source_polls),
                    )
                )
    assert_same_rows(rows(queries.feed_outages(spark, export)), expected)


def test_item_versions(spark, export, polls):
    snapshots_by_item = defaultdict(list)
    expected = []
    for name, items in polls:
        for guid, content in {
            guid: content for guid, *content in reversed(items) if guid
        }.items():
            snapshots_by_item[parse_source(name), guid].append(
                (content, parse_fetch_time(name))
            )
    for key, snapshots in snapshots_by_item.items():
        versions = [
            (content, [time for _, time in group])
            for content, group in groupby(snapshots, lambda snapshot: snapshot[0])
        ]
        for version_no, (content, times) in enumerate(versions, 1):
            expected.append(
                (
                    *key,
                    version_no,
                    *content,
                    times[0],
                    times[-1],
                    len(times),
                    version_no == len(versions),
                )
            )
    assert_same_rows(rows(queries.feed_item_versions(spark, export)), expected)


def test_poll_cadence(spark, export, polls):
    fetch_times = defaultdict(lambda: defaultdict(set))
    expected = []
    for name, items in polls:
        for guid in filter(None, (guid for guid, _, _ in items)):
            fetch_times[parse_source(name)][guid].add(
                parse_fetch_time(name).timestamp()
            )
    for source, items in fetch_times.items():
        times = sorted(set().union(*items.values()))
        mean_interval = (
            fmean(later - earlier for earlier, later in pairwise(times)) / 60
            if len(times) > 1
            else None
        )
        median_lifetime = median(
            (max(item_times) - min(item_times)) // 60 for item_times in items.values()
        )
        expected.append(
            (
                source,
                len(times),
                mean_interval,
                len(items),
                median_lifetime,
                fmean(len(item_times) == 1 for item_times in items.values()),
            )
        )
    assert_same_rows(rows(queries.feed_poll_cadence(spark, export)), expected)


def test_parser_limits_batch_size(spark):
    document = feed(item(description="x" * 100_000)).encode()
    files = pa.table(
        {"file_name": [f"{n}_AAA.xml" for n in range(100)], "content": [document] * 100}
    )
    parsed = list(feeds._parse(iter(files.to_batches())))
    assert (
        sum(map(len, parsed)) == 100
        and max(batch.nbytes for batch in parsed) < 2_000_000
    )
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert feeds.parse_feeds(spark.createDataFrame(files)).count() == 100
    assert spark.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)


@pytest.mark.parametrize(
    "query",
    [
        queries.feed_quarantine,
        queries.feed_items,
        queries.feed_poll_yield,
        queries.feed_pubdates,
        queries.feed_item_counts,
        queries.feed_poll_cadence,
        queries.feed_outages,
    ],
)
def test_queries_limit_parser_input_and_output_batch_sizes(
    spark, tmp_path, monkeypatch, query
):
    original_parse = feeds._parse
    sizes_path = tmp_path / "batch_sizes"

    def log_batch_sizes(batches):
        for batch in batches:
            with sizes_path.open("a") as log:
                log.write(f"{batch.nbytes}\n")
            yield batch

    document = feed(item(description="x" * 100_000))
    files = [(f"{n}_AAA.xml", document) for n in range(400)]
    export = write_export(tmp_path, feed_files=files, ref_news_src=[("AAA", "Alpha")])
    monkeypatch.setattr(
        feeds,
        "_parse",
        lambda batches: log_batch_sizes(original_parse(log_batch_sizes(batches))),
    )
    rows(query(spark.newSession(), export))
    assert 0 < max(map(int, sizes_path.read_text().split())) < 5_000_000


def test_parser_peak_memory_is_below_large_feed_size():
    document = feed(
        *(item(item_no, description="x" * 200) for item_no in range(50_000))
    ).encode()
    files = pa.record_batch({"file_name": ["1_AAA.xml"], "content": [document]})
    count, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, feeds._parse(iter([files]))))
    )
    assert count == 50_000 and peak_bytes < len(document) / 2


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "cp1251"])
def test_large_and_small_feeds_parse_identically(encoding):
    document = """<?xml version="1.0" encoding="windows-1251"?>
    <channel xmlns:m="urn:m"><item/><group><item/><channel><item/></channel></group>{}
      <channel><item><guid>я<!-- - -->&lt;<br/>rest</guid><guid/><item/></item><m:item/><group><item/></group></channel>
      <channel><item><description><b>nested</b></description></item></channel>
    </channel>"""
    for padding in ("", " " * 2_000_000):
        files = pa.record_batch(
            {
                "file_name": ["1_AAA.xml"],
                "content": [document.format(padding).encode(encoding)],
            }
        )
        assert [
            tuple(row.values())
            for batch in feeds._parse(iter([files]))
            for row in batch.to_pylist()
        ] == [
            ("1_AAA.xml", 1, "я<", None, None, None),
            ("1_AAA.xml", 2, None, None, "", None),
        ]


def test_detects_non_utf8_bytes_and_truncation_at_end_of_large_feed(spark):
    body = feed(*[item(description="x" * 1000)] * 2000, item(description="Москва"))
    document = ('<?xml version="1.0" encoding="windows-1251"?>' + body).encode("cp1251")
    files = pa.table(
        {"file_name": ["1_AAA.xml", "2_AAA.xml"], "content": [document, document[:-1]]}
    )
    entries = rows(
        feeds.parse_feeds(spark.createDataFrame(files)),
        "file_name",
        "item_no",
        "description",
        "content",
    )
    assert sorted(entries) == [
        *(("1_AAA.xml", item_no, "x" * 1000, None) for item_no in range(1, 2001)),
        ("1_AAA.xml", 2001, "Москва", None),
        ("2_AAA.xml", 0, None, document[:-1]),
    ]


LONG_TEXT = "я€" * 500


@pytest.fixture
def over_a_long_feed(spark, tmp_path, monkeypatch):
    """Return a query runner over a large and a small feed that asserts parser output batches stay small."""
    original_parse = feeds._parse
    sizes_path = tmp_path / "batch_sizes"
    large_feed = feed(
        *(item(item_no, description=LONG_TEXT) for item_no in range(1, 3001)),
        item(guid=None),
    )
    files = [("0_AAA.xml", large_feed), ("86400_AAA.xml", feed(item(1)))]
    export = write_export(tmp_path, feed_files=files, ref_news_src=[("AAA", "Alpha")])

    def parse_and_log_batch_sizes(batches):
        for batch in original_parse(batches):
            with sizes_path.open("a") as log:
                log.write(f"{batch.nbytes}\n")
            yield batch

    def run_query(query):
        actual = sorted(rows(query(spark, export)))
        assert max(map(int, sizes_path.read_text().split())) < 3_000_000
        return actual

    monkeypatch.setattr(feeds, "_parse", parse_and_log_batch_sizes)
    return run_query


def test_large_feed_quarantine(over_a_long_feed):
    assert over_a_long_feed(queries.feed_quarantine) == [
        ("0_AAA.xml", 3001, "no_guid", None)
    ]


def test_large_feed_items(over_a_long_feed):
    pub_date = "Mon, 11 Mar 2024 09:05:00 GMT"
    assert over_a_long_feed(queries.feed_items) == [
        *(
            ("0_AAA.xml", item_no, "AAA", str(item_no), pub_date, LONG_TEXT)
            for item_no in range(1, 3001)
        ),
        ("0_AAA.xml", 3001, "AAA", None, pub_date, "text"),
        ("86400_AAA.xml", 1, "AAA", "1", pub_date, "text"),
    ]


def test_large_feed_poll_yield(over_a_long_feed):
    assert over_a_long_feed(queries.feed_poll_yield) == [
        ("0_AAA.xml", "AAA", parse_utc("1970-01-01"), 3000, 3000, False),
        ("86400_AAA.xml", "AAA", parse_utc("1970-01-02"), 1, 0, False),
    ]


def test_large_feed_pubdates(over_a_long_feed):
    keys = [
        *(("0_AAA.xml", item_no) for item_no in range(1, 3002)),
        ("86400_AAA.xml", 1),
    ]
    timestamp = parse_utc("2024-03-11 09:05")
    assert over_a_long_feed(queries.feed_pubdates) == [
        (*key, timestamp, timestamp.date()) for key in keys
    ]


def test_large_feed_item_counts(over_a_long_feed):
    assert over_a_long_feed(queries.feed_item_counts) == [
        ("0_AAA.xml", "AAA", True, 3001, 3000, 1),
        ("86400_AAA.xml", "AAA", True, 1, 1, 0),
    ]


def test_large_feed_poll_cadence(over_a_long_feed):
    assert over_a_long_feed(queries.feed_poll_cadence) == [
        ("AAA", 2, 1440.0, 3000, 0.0, 2999 / 3000)
    ]


def test_large_feed_outages(over_a_long_feed):
    assert over_a_long_feed(queries.feed_outages) == [
        ("AAA", parse_utc("1970-01-01"), parse_utc("1970-01-02"), 0)
    ]


def make_entity_expansion_feed(count):
    """Build a small synthetic feed whose DTD entity expands to 3,000 extra elements per item."""
    items = (item(item_no, description="text&tags;") for item_no in range(1, count + 1))
    return f'<!DOCTYPE rss [<!ENTITY tags "{"<br/>" * 3000}">]>' + feed(*items)


def make_unclosed_item_feed():
    """Build a large malformed feed whose first item is never closed, so all other items nest inside it."""
    return feed("<item>", *(item(item_no) for item_no in range(20_000)))


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_dtd_entity_expansion_uses_bounded_memory(encoding):
    files = pa.record_batch(
        {
            "file_name": ["1_AAA.xml"],
            "content": [make_entity_expansion_feed(50).encode(encoding)],
        }
    )
    parsed, peak_bytes = measure_peak_memory(
        lambda: pa.Table.from_batches(feeds._parse(iter([files])))
    )
    assert parsed["description"].to_pylist() == ["text"] * 50 and peak_bytes < 1_000_000


def test_item_with_many_nested_elements_uses_bounded_memory():
    document = feed(
        item(description="first&#13;\n<?note?>second" + "<p>nested</p>rest" * 100_000)
    ).encode()
    files = pa.record_batch({"file_name": ["1_AAA.xml"], "content": [document]})
    parsed, peak_bytes = measure_peak_memory(
        lambda: pa.Table.from_batches(feeds._parse(iter([files])))
    )
    assert (
        parsed["description"].to_pylist() == ["first\r\nsecond"]
        and peak_bytes < 1_000_000
    )


@pytest.fixture
def over_bulky_feeds(spark, tmp_path, monkeypatch):
    """Return a query runner over entity-expansion, unclosed-item and normal feeds that asserts low parser memory."""
    original_parse = feeds._parse
    peaks_path = tmp_path / "peaks"
    files = [
        ("0_AAA.xml", make_entity_expansion_feed(50)),
        ("3600_AAA.xml", make_unclosed_item_feed()),
        ("86400_AAA.xml", feed(item(1))),
    ]
    export = write_export(tmp_path, feed_files=files, ref_news_src=[("AAA", "Alpha")])

    def parse_and_log_peak_memory(batches):
        # Arrow imports pandas when a worker creates its first array. Warm up to exclude that from the measurement.
        pa.array([0])
        tracemalloc.start()
        try:
            parsed = list(original_parse(batches))
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        with peaks_path.open("a") as log:
            log.write(f"{peak_bytes}\n")
        yield from parsed

    def run_query(query):
        actual = sorted(rows(query(spark, export)))
        assert max(map(int, peaks_path.read_text().split())) < 5_000_000
        return actual

    monkeypatch.setattr(feeds, "_parse", parse_and_log_peak_memory)
    return run_query


def test_pathological_feed_items(over_bulky_feeds):
    pub_date = "Mon, 11 Mar 2024 09:05:00 GMT"
    assert over_bulky_feeds(queries.feed_items) == [
        *(
            ("0_AAA.xml", item_no, "AAA", str(item_no), pub_date, "text")
            for item_no in range(1, 51)
        ),
        ("86400_AAA.xml", 1, "AAA", "1", pub_date, "text"),
    ]


def test_pathological_feed_poll_yield(over_bulky_feeds):
    assert over_bulky_feeds(queries.feed_poll_yield) == [
        ("0_AAA.xml", "AAA", parse_utc("1970-01-01"), 50, 50, False),
        ("86400_AAA.xml", "AAA", parse_utc("1970-01-02"), 1, 0, False),
    ]


def test_pathological_feed_pubdates(over_bulky_feeds):
    keys = [*(("0_AAA.xml", item_no) for item_no in range(1, 51)), ("86400_AAA.xml", 1)]
    timestamp = parse_utc("2024-03-11 09:05")
    assert over_bulky_feeds(queries.feed_pubdates) == [
        (*key, timestamp, timestamp.date()) for key in keys
    ]


def test_pathological_feed_item_counts(over_bulky_feeds):
    assert over_bulky_feeds(queries.feed_item_counts) == [
        ("0_AAA.xml", "AAA", True, 50, 50, 0),
        ("3600_AAA.xml", "AAA", False, 0, 0, 0),
        ("86400_AAA.xml", "AAA", True, 1, 1, 0),
    ]


def test_pathological_feed_poll_cadence(over_bulky_feeds):
    assert over_bulky_feeds(queries.feed_poll_cadence) == [
        ("AAA", 2, 1440.0, 50, 0.0, 49 / 50)
    ]


def test_pathological_feed_outages(over_bulky_feeds):
    assert over_bulky_feeds(queries.feed_outages) == [
        ("AAA", parse_utc("1970-01-01"), parse_utc("1970-01-02"), 1)
    ]
