import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from mentionmill.analytics.components import connected_components, find_verified_edges
from mentionmill.operators import partitioning
from mentionmill.operators.partitioning import (
    anti_join_history,
    fits_broadcast,
    broadcast_or_salted_join,
    semi_join_history,
    assign_surrogate_keys,
)
from mentionmill.sources.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows, rows, stages_run


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, without_broadcasts, how):
    fact_df = spark.createDataFrame(
        [(key, n) for n in range(50) for key in (1, 1, 2, None)], "key int, n int"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key int, label string"
    )
    assert_same_rows(
        rows(broadcast_or_salted_join(fact_df, lookup_df, "key", how)),
        rows(fact_df.join(lookup_df, "key", how)),
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_broadcast_check_uses_uncompressed_size(spark):
    def make_padded_df(num_rows):
        return materialize(
            spark.range(num_rows).withColumn("padding", F.repeat(F.lit("x"), 500))
        )

    assert fits_broadcast(make_padded_df(1000))
    assert not fits_broadcast(make_padded_df(300_000))


def test_small_batch_prefilters_history_with_broadcast_semi_join(spark, capsys):
    history_df, batch_df = (
        materialize(spark.range(*ids).toDF("news_id"))
        for ids in [(0, 1000), (998, 1002)]
    )
    new_df = anti_join_history(batch_df, history_df, ["news_id"])
    plan = get_query_plan(new_df, capsys)
    assert "BroadcastHashJoin LeftSemi" in plan
    assert sorted(rows(new_df)) == [(1000,), (1001,)]


def test_surrogate_keys_are_unique_above_last_id_and_independent_of_partitioning(spark):
    keys_df = spark.range(5000).select(
        F.nullif(F.col("id").cast("string"), F.lit("7")).alias("key")
    )
    first, second = (
        dict(
            rows(
                assign_surrogate_keys(
                    keys_df.repartition(partitions), "id", ["key"], 2**40
                )
            )
        )
        for partitions in (1, 7)
    )
    assert first == second
    assert len(set(first.values())) == 5000 and min(first.values()) > 2**40


@pytest.mark.parametrize("batch_edges", [1, 60, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, batch_edges):
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(-50, 150)]
    star = [(2**60, 1000 + n) for n in range(100)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    edges = chain + star + random_edges + chain[:5]
    roots = dict(
        rows(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), batch_edges
            )
        )
    )

    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots.keys() == expected.keys()
    assert all(
        roots[node] in group and len({roots[other] for other in group}) == 1
        for node, group in expected.items()
    )


def test_connects_near_duplicate_bucket_without_all_pairs_comparison(spark):
    duplicates = range(20_000)
    outliers = range(100_000, 100_030)
    members_df = spark.createDataFrame(
        [(0, node) for node in (*duplicates, *outliers)], "bucket bigint, node bigint"
    )
    candidate_counts = []

    def verify(pairs_df):
        candidate_counts.append(pairs_df.count())
        return pairs_df.filter(
            "b < 100000 OR (a = 17 AND b = 100003) OR (a = 100010 AND b = 100020)"
        )

    roots = dict(rows(connected_components(find_verified_edges(members_df, verify))))
    assert roots.keys() == {*duplicates, 100_003, 100_010, 100_020}
    assert (
        len({roots[node] for node in (*duplicates, 100_003)}) == 1
        and roots[100_010] == roots[100_020] != roots[0]
    )
    assert sum(candidate_counts) < 60 * len(duplicates)


def make_single_day_model(spark):
    news_df = spark.range(5000).selectExpr(
        "id AS news_id", "DATE '2024-03-01' AS news_date", "'AAA' AS news_src_id"
    )
    entity_df = spark.range(50).selectExpr(
        "id AS entity_id", "'X' AS entity_name", "'PER' AS entity_type_id"
    )
    return (
        news_df,
        entity_df,
        materialize(
            spark.range(20_000).selectExpr(
                "id DIV 4 AS news_id", "id % 50 AS entity_id"
            )
        ),
    )


def assert_shuffle_records_per_task_bounded(spark, monkeypatch, build_df):
    expected = rows(build_df())
    monkeypatch.setattr(partitioning, "TASK_BYTES", 2000)
    with stages_run(spark) as stages:
        assert_same_rows(rows(build_df()), expected)
    assert (
        0
        < max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        < 8000
    )


def test_large_batch_anti_join_has_bounded_task_size(
    spark, without_broadcasts, monkeypatch
):
    history_df, batch_df = (
        materialize(spark.range(*ids).toDF("news_id"))
        for ids in [(0, 20_000), (19_000, 21_000)]
    )
    assert_shuffle_records_per_task_bounded(
        spark, monkeypatch, lambda: anti_join_history(batch_df, history_df, ["news_id"])
    )


def test_large_batch_semi_join_does_not_sort_history(spark, without_broadcasts, capsys):
    history_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, label string"
    )
    batch_df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "key int")
    matched_df = semi_join_history(history_df, batch_df, ["key"])
    assert "Sort" not in get_query_plan(matched_df, capsys)
    assert sorted(rows(matched_df)) == [(1, "a"), (1, "a"), (1, "b")]
    assert_same_rows(
        rows(anti_join_history(batch_df, history_df, ["key"])), [(3,), (None,)]
    )
