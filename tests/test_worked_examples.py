"""Test queries against hand-computed results, so that the same mistake in PySpark and SQL cannot go unnoticed."""

from datetime import date, timedelta
from math import sqrt

import pytest

from mentionmill.queries import audits, marts, tagging, trends
from tests.support import assert_same_rows, parse_utc, rows, write_export

FEB, FEB28, FEB29, MAR1, MAR3, MAR4 = (
    date(2024, *day) for day in [(2, 1), (2, 28), (2, 29), (3, 1), (3, 3), (3, 4)]
)
EARLY = parse_utc("2024-02-01")
LOADED = parse_utc("2024-03-03 12:00")
# Day boundary in Moscow time: the last second of 3 March and the first second of 4 March.
EVE = parse_utc("2024-03-03 20:59:59")
MIDNIGHT = parse_utc("2024-03-03 21:00")


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write an export where links reference missing news 8 and entity 9, and news 7 and entity 5 have no links."""
    news = [
        (FEB28, "AAA", "u"),
        (FEB29, "AAA", "v"),
        (FEB29, "BBB", "u"),
        (MAR1, "BBB", "w"),
    ]
    news += [(MAR4, "AAA", "U"), (MAR4, "BBB", None), (MAR4, "ZZZ", None)]
    entities = [
        ("OSLO", "LOC"),
        ("ROME", "LOC"),
        ("ACME", "ORG"),
        (None, None),
        ("Oslo", "ORG"),
    ]
    news_by_entity = {1: [1, 2, 3, 4, 8], 2: [2, 3, 5], 3: [6], 4: [1], 9: [1, 8]}
    synonyms = [
        ("oslo", "Rome"),
        ("Oslo", "Acme"),
        ("Rome", "Roma"),
        ("x", "X"),
        ("p", "q"),
        ("q", "p"),
    ]
    staged_rows = [
        *[(MIDNIGHT, "AAA", "v", "oslo", "LOC")] * 2,
        (EVE, "BBB", "v", "oslo", "LOC"),
        (MIDNIGHT, "AAA", "n", "Acme", "ORG"),
        (MIDNIGHT, "AAA", "n", "acme", "LOC"),
        (MIDNIGHT, "AAA", "n", "Rome", "LOC"),
        (MIDNIGHT, "AAA", "n", "Bern", "LOC"),
        (EVE, "AAA", None, "Bern", "LOC"),
        (None, None, "m", "Photo", "ORG"),
        (MIDNIGHT, "ZZZ", "m", "Photo", "ORG"),
    ]
    return write_export(
        tmp_path_factory.mktemp("history"),
        news=[
            (news_id, day, LOADED, source, uid)
            for news_id, (day, source, uid) in enumerate(news, 1)
        ],
        entity=[
            (entity_id, name, LOADED, entity_type)
            for entity_id, (name, entity_type) in enumerate(entities, 1)
        ],
        news_x_entity=[
            (n, e, LOADED) for e, news_ids in news_by_entity.items() for n in news_ids
        ]
        + [(2, 3, parse_utc("2024-03-02 23:59"))],
        ref_synonyms=[(*rule, EARLY) for rule in synonyms]
        + [("OSLO", "rome", parse_utc("2024-03-01"))],
        ref_exceptions=[("acme", LOADED, "LOC"), ("Photo", EARLY, None)],
        ref_news_src=[("AAA", "a" * 25), ("BBB", "b" * 26)],
        ref_entity_type=[("LOC", "Place"), ("ORG", "Organisation")],
        stg_news=[(*row, LOADED) for row in staged_rows],
    )


def test_rolling_weekly_sums_include_days_before_timeline_start(spark, history):
    assert sorted(
        rows(trends.entity_timelines(spark, history, MAR1, date(2024, 3, 8)))
    ) == [
        (1, "OSLO", [1, 0, 0, 0, 0, 0, 0, 0], [4, 4, 4, 4, 4, 4, 3, 1]),
        (2, "ROME", [0, 0, 0, 1, 0, 0, 0, 0], [2, 2, 2, 3, 3, 3, 3, 1]),
        (3, "ACME", [0, 0, 0, 1, 0, 0, 0, 0], [1, 1, 1, 2, 2, 2, 2, 1]),
    ]


def test_subtotals_count_distinct_news_and_entities(spark, history):
    expected = [
        (3, FEB, None, None, 6, 3, 3),
        (3, MAR1, None, None, 3, 3, 3),
        (5, None, "AAA", None, 5, 3, 3),
        (5, None, "BBB", None, 4, 3, 3),
        (6, None, None, "LOC", 7, 5, 2),
        (6, None, None, "ORG", 2, 2, 1),
        (7, None, None, None, 9, 6, 3),
    ]
    actual = rows(trends.mention_totals(spark, history))
    assert_same_rows([row for row in actual if row[0] in (3, 5, 6, 7)], expected)
    assert [
        sum(row[4] for row in actual if row[0] == grouping_id)
        for grouping_id in range(8)
    ] == [9] * 8


def test_link_missing_both_parents_counts_as_one_violation(spark, history):
    actual = rows(audits.constraint_audit(spark, history))
    assert len(actual) == 7 * 4
    assert sorted(row for row in actual if row[3]) == [
        ("news", "missing_parent", 7, 1),
        ("news_x_entity", "missing_parent", 13, 3),
        ("ref_news_src", "too_long", 2, 1),
    ]


@pytest.mark.parametrize(
    "days_later, added", [(2, [(MAR3, "AAA", "LOC", "BERN", 1)]), (3, [])]
)
def test_staged_news_is_counted_only_within_three_days(
    spark, history, days_later, added
):
    rome_counts = [
        (FEB28, "AAA", 2),
        (FEB29, "AAA", 3),
        (FEB29, "BBB", 3),
        (MAR1, "BBB", 2),
        (MAR4, "AAA", 1),
    ]
    actual = rows(
        marts.stage_to_marts(spark, history, MAR3 + timedelta(days=days_later))
    )
    assert_same_rows(
        actual,
        [(day, source, "LOC", "ROME", count) for day, source, count in rome_counts]
        + added,
    )


def test_trends_and_rank_changes_at_window_boundaries(spark, tmp_path):
    day_0, day_1, day_30, day_31 = (
        FEB + timedelta(days=offset) for offset in (0, 1, 30, 31)
    )
    counts = [
        (day_0, 1, 50),
        (day_0, 2, 51),
        (day_0, 3, 4),
        (day_1, 2, 5),
        (day_1, 3, 60),
    ]
    mentions = [
        (day, e)
        for day, e, count in [*counts, (day_30, 1, 5), (day_31, 1, 5)]
        for _ in range(count)
    ]
    export = write_export(
        tmp_path,
        news=[
            (news_id, day, LOADED, "AAA") for news_id, (day, _) in enumerate(mentions)
        ],
        entity=[(entity_id, None, LOADED, "LOC") for entity_id in (1, 2, 3)],
        news_x_entity=[
            (news_id, entity_id, LOADED)
            for news_id, (_, entity_id) in enumerate(mentions)
        ],
    )
    expected_trending = [
        (day_0, 1, None, 50, 0, 50.0),
        (day_0, 2, None, 51, 0, 51.0),
        (day_1, 3, None, 60, 4, (60 - 4 / 30) / sqrt(34 / 30)),
        (day_30, 1, None, 5, 50, (5 - 50 / 30) / sqrt(80 / 30)),
        (day_31, 1, None, 5, 5, (5 - 5 / 30) / sqrt(35 / 30)),
    ]
    assert_same_rows(rows(trends.trending_entities(spark, export)), expected_trending)
    rank_changes = rows(
        marts.rank_movers(spark, export).drop("news_src_id", "entity_type_id")
    )
    assert sorted(rank_changes) == [
        (day_1, 2, 2, -1, 2, -1),
        (day_1, 3, 1, 2, 1, 2),
        (day_31, 1, 1, 0, 2, 1),
    ]


def test_gazetteer_metrics_and_gaps_on_labelled_texts(spark, tmp_path):
    labels = [
        (0, 4, "LOC", "oslo"),
        (6, 10, "LOC", "OSLO"),
        (12, 15, "PER", "Ann"),
        (17, 21, "ORG", None),
    ]
    spans = [
        dict(zip(("start_pos", "end_pos", "entity_type", "entity_nm"), label))
        for label in labels
    ]
    export = write_export(
        tmp_path,
        labeled_texts=[
            (1, "Oslo, Oslo, Ann, Acme", False, spans),
            (2, "Oslo", True, []),
        ],
        gazetteer=[("Oslo", "Oslo", "LOC"), ("Acme", "Acme", "ORG")],
    )
    expected = [
        ("LOC", 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("PER", 1, 0, 0, None, 0.0, 0.0),
        ("ORG", 0, 1, 0, 0.0, None, 0.0),
    ]
    assert_same_rows(rows(tagging.tagger_evaluation(spark, export)), expected)
    assert rows(tagging.gazetteer_gaps(spark, export)) == [("ANN", "ANN", "PER", 1)]
