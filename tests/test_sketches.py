import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from mentionmill.analytics import sketches
from mentionmill.functions.dates import DateRange
from mentionmill.queries import estimates
from mentionmill.sources.export import Export
from mentionmill.tables import LINKS, NEWS
from tests.support import read_export, rows


@pytest.fixture(params=["medium_export", "awkward_export"])
def export(request):
    return request.getfixturevalue(request.param)


def test_distinct_entity_estimates_are_within_five_percent(spark, export):
    tables = read_export(export)
    mentions = defaultdict(list)
    news = {news_id: (day, source) for news_id, day, _, source, _ in tables["news"]}
    for news_id, entity_id, _ in tables["news_x_entity"]:
        if news_id in news:
            mentions[news[news_id]].append(entity_id)

    def get_expected_distinct_count(day, source, lookback):
        entity_ids = {
            entity
            for lag in range(lookback + 1)
            for entity in mentions.get((day - timedelta(days=lag), source), [])
        }
        return pytest.approx(len(entity_ids), rel=0.05, abs=2)

    actual = rows(estimates.approx_distinct_entities(spark, export))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(entities) for key, entities in mentions.items()
    }
    for day, source, _, *estimated in actual:
        assert estimated == [
            get_expected_distinct_count(day, source, lookback)
            for lookback in (0, 7, 30)
        ]

    sketches_df = sketches.entity_sketches(
        Export(spark, export).read(NEWS), Export(spark, export).read(LINKS)
    )
    for source, estimated in rows(
        sketches.distinct_entities_between(
            sketches_df, DateRange(date(2024, 1, 1), date(2024, 2, 20))
        )
    ):
        assert estimated == get_expected_distinct_count(date(2024, 2, 20), source, 50)


def assert_frequency_estimates_within_bounds(actual, counts):
    total = counts.total()
    assert {pair for pair, n in counts.items() if n >= 0.002 * total} <= {
        row[:2] for row in actual
    }
    for name, entity_type, estimated, total_rows in actual:
        assert total_rows == total and counts[
            name, entity_type
        ] >= 0.001 * total >= abs(estimated - counts[name, entity_type])


def test_frequent_names(spark, export):
    counts = Counter(
        (row[3].upper(), row[4])
        for row in read_export(export)["stg_news"]
        if None not in row[3:5]
    )
    assert_frequency_estimates_within_bounds(
        rows(estimates.approx_frequent_names(spark, export)), counts
    )


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN '1:HOT' WHEN id % 300 = 1 THEN 'WARM' ELSE string(id) END AS entity_nm"
    stage_df = spark.range(300_000).selectExpr(name_expr, "'a:b' AS entity_type")
    assert_frequency_estimates_within_bounds(
        rows(sketches.frequent_names(stage_df)), Counter(rows(stage_df))
    )


def test_load_delay_quantile_rank_error_is_within_half_a_percent(spark, export):
    item_timestamps = defaultdict(list)
    delays = defaultdict(list)
    for published_at, source, uid, _, _, loaded_at in read_export(export)["stg_news"]:
        if None not in (published_at, source, uid, loaded_at):
            item_timestamps[source, uid].append((published_at, loaded_at))
    for (source, _), timestamps in item_timestamps.items():
        published_at, loaded_at = map(min, zip(*timestamps))
        delays[source].append((loaded_at - published_at) // timedelta(seconds=1))

    actual = rows(estimates.approx_load_delay(spark, export))
    assert {row[0]: row[1] for row in actual} == {
        source: len(seconds) for source, seconds in delays.items()
    }
    for source, n, *quantiles in actual:
        sorted_delays = sorted(delays[source])
        for p, estimated in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((p - 0.005) * n))
            max_rank = min(n, math.ceil((p + 0.005) * n + 1))
            assert (
                sorted_delays[min_rank - 1] <= estimated <= sorted_delays[max_rank - 1]
            )
