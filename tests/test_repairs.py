from collections import Counter
from datetime import date, timedelta
from zoneinfo import ZoneInfo

import pytest

from mentionmill.operators.partitioning import BROADCAST_LIMIT_SETTING
from mentionmill.plans import marts, repairs
from mentionmill.plans.warehouse import create_sandbox_warehouse
from mentionmill.queries import repairs as queries
from mentionmill.sources.export import Export
from mentionmill.sources.store import Store, append
from mentionmill.tables import (
    FEED_FILES,
    GAZETTEER,
    REJECTED_STAGE_ROWS,
    STAGE,
)
from tests.brute_force import ReferenceWarehouse, build_stage_rows, tokenize
from tests.support import (
    assert_same_rows,
    parse_utc,
    feed,
    item,
    read_export,
    rows,
    count_shuffled_rows,
    stages_run,
    write_export,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (11, 12, 13))
REFERENCE_DATA = dict(
    ref_news_src=[("AAA", "Alpha")], ref_entity_type=[("LOC", "Place")]
)


def interrupt_before_commit(table, job):
    original_commit = Store.commit

    def failing_commit(store, *changes, marks=None):
        if any(change.table == table for change in changes):
            raise InterruptedError
        return original_commit(store, *changes, marks=marks)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "commit", failing_commit)
        job()


def get_monthly_totals(warehouse):
    return sorted(
        rows(
            marts.named_statistics(warehouse),
            "actual_date",
            "entity_name",
            "monthly_qnt",
        )
    )


def test_quarantine_reload_matches_reference(spark, awkward_export):
    tables = read_export(awkward_export)
    today = date(2024, 3, 14)
    reference = ReferenceWarehouse(tables)
    reference.load(tables["stg_news"])
    reference.refresh(today)
    quarantined = [
        row
        for row in tables["stg_news"]
        if row[0] is None or row[1] not in reference.sources
    ]
    reference.sources |= {row[1] for row in quarantined} - {None}
    dates = {
        link[0]
        for link in reference.load([row for row in quarantined if row[0] and row[1]])
        if link[0] <= today
    }
    reference.recount(
        dates,
        {
            affected
            for day in dates
            for n in range(31)
            if (affected := day + timedelta(days=n)) <= today
        },
    )

    news = Counter(record[:2] for record in reference.news.values())
    links = Counter(
        reference.news[news_id][:2]
        for news_id, _ in reference.links
        if news_id in reference.news
    )
    mentions = Counter(key[1:3] for key in Counter(reference.daily).elements())
    monthly = Counter(
        (day, row[1])
        for day, stats in reference.statistics.items()
        for row in stats
        for _ in range(row[7])
    )
    expected = [
        (
            *key,
            *((0, count) if None in key else (count, 0)),
            news[key],
            links[key],
            mentions[key],
            monthly[key],
        )
        for key, count in Counter(
            (row[0] and row[0].date(), row[1]) for row in quarantined
        ).items()
    ]
    assert_same_rows(rows(queries.quarantine_reload(spark, awkward_export)), expected)
    assert any(row[2] and row[7] for row in expected)


def rebuild_reference_warehouse(tables, time_zone):
    reference = ReferenceWarehouse(tables | dict(news=[], entity=[], news_x_entity=[]))
    return reference, set(
        reference.load(
            build_stage_rows(
                tables["feed_files"], tables["gazetteer"], ZoneInfo(time_zone)
            )
        )
    )


def test_warehouse_rebuild_matches_reference(spark, medium_export):
    reference, links = rebuild_reference_warehouse(
        read_export(medium_export), "Europe/Moscow"
    )
    dates = {link[0] for link in links if link[0] <= date(2024, 3, 15)}
    reference.recount(dates, dates)
    assert_same_rows(
        rows(queries.warehouse_rebuild(spark, medium_export)),
        reference.named_statistics(date.min, date.max),
    )


def test_archive_retag_matches_reference(spark, medium_export):
    tables = read_export(medium_export)
    known_forms = {
        tokenize(entry[0]) for entry in tables["gazetteer"] if None not in entry
    }
    labeled = [
        (
            text[span["start_pos"] : span["end_pos"]],
            span["entity_nm"],
            span["entity_type"],
        )
        for _, text, _, spans in tables["labeled_texts"]
        for span in spans
        if None not in span.values()
        and 0 <= span["start_pos"] < span["end_pos"] <= len(text)
    ]
    extended_gazetteer = tables["gazetteer"] + [
        entry for entry in labeled if tokenize(entry[0]) not in known_forms
    ]
    reference, links_before = rebuild_reference_warehouse(tables, "UTC")
    reference.links.clear()
    links_after = set(
        reference.load(build_stage_rows(tables["feed_files"], extended_gazetteer))
    )
    expected = [
        (*link, "added" if link in links_after else "withdrawn")
        for link in links_before ^ links_after
    ]
    assert_same_rows(rows(queries.archive_retag(spark, medium_export)), expected)
    assert expected


@pytest.fixture
def york_export(tmp_path):
    body = feed(
        item("a", "11 Mar 2024 9:00", "New York and Oslo"),
        item("b", "12 Mar 2024 9:00", "York and Bern"),
    )
    labels = [
        (0, 8, "New York"),
        (0, 8, "New York"),
        (10, 14, "Christiania"),
        (16, 21, "Bern"),
        (16, 20, None),
    ]
    spans = [
        dict(start_pos=start, end_pos=end, entity_type="LOC", entity_nm=name)
        for start, end, name in labels
    ]
    return write_export(
        tmp_path / "export",
        feed_files=[("1_AAA.xml", body)],
        gazetteer=[("York", "York", "LOC"), ("OSLO", "Oslo", "LOC")],
        labeled_texts=[(1, "New York, Oslo, Bern", True, spans)],
        **REFERENCE_DATA,
    )


def test_longer_labeled_form_replaces_gazetteer_match(spark, york_export):
    assert sorted(rows(queries.archive_retag(spark, york_export))) == [
        (MONDAY, "AAA", "a", "NEW YORK", "LOC", "added"),
        (MONDAY, "AAA", "a", "YORK", "LOC", "withdrawn"),
    ]


def test_quarantine_report_shuffles_only_reported_links(
    spark, without_broadcasts, tmp_path
):
    loaded_at = parse_utc("2024-03-11 12:00")
    export = write_export(
        tmp_path,
        news=[
            (n, MONDAY, loaded_at, {0: "NEW", 1: "NEW", 2: None}.get(n, "AAA"))
            for n in range(10_000)
        ],
        news_x_entity=[
            (n, entity_id, loaded_at) for n in range(10_000) for entity_id in (1, 2)
        ],
    )
    warehouse = create_sandbox_warehouse(Export(spark, export))
    reasons = {"NEW": "unknown_source", None: "null_source"}
    quarantined = [
        (loaded_at, source, "u", "Oslo", "LOC", loaded_at, reason, 3)
        for source, reason in reasons.items()
    ]
    warehouse.commit(
        append(
            REJECTED_STAGE_ROWS,
            spark.createDataFrame(quarantined, REJECTED_STAGE_ROWS.schema),
        )
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    with stages_run(spark) as stages:
        report = rows(repairs.build_quarantine_report(warehouse))
    assert_same_rows(
        report, [(MONDAY, "NEW", 0, 3, 2, 4, 0, 0), (MONDAY, None, 0, 3, 1, 2, 0, 0)]
    )
    assert 0 < count_shuffled_rows(stages) < 1000
