"""Evaluate the trained models on held-out data."""

import math
import random
from datetime import date, timedelta
from itertools import pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from mentionmill.models import forecast, labels, span_finder, topics
from mentionmill.queries import tagging
from mentionmill.sources.export import Export
from mentionmill.tables import LABELED_TEXTS, LINKS
from tests.brute_force import build_stage_rows
from tests.support import (
    make_df,
    read_export,
    rows,
    count_shuffled_rows,
    stages_run,
    measure_peak_memory,
    write_export,
)


@pytest.fixture(scope="module")
def tables(medium_export):
    return read_export(medium_export)


@pytest.fixture(scope="module")
def held_out(tables):
    """Return the test spans with their surface forms, keyed by text ID and span number."""
    return {
        (text_id, span_no): dict(
            span, surface=text[span["start_pos"] : span["end_pos"]]
        )
        for text_id, text, is_test, spans in tables["labeled_texts"]
        for span_no, span in enumerate(spans, 1)
        if is_test and None not in (span["start_pos"], span["end_pos"])
    }


@pytest.fixture(scope="module")
def blinded_export(tables, tmp_path_factory):
    """Export the texts with test span types and normal forms masked, plus synthetic invalid training labels."""
    texts = [
        (
            text_id,
            text,
            is_test,
            (
                [dict(span, entity_type=None, entity_nm=None) for span in spans]
                if is_test
                else spans
            ),
        )
        for text_id, text, is_test, spans in tables["labeled_texts"]
    ]
    invalid_spans = [
        dict(start_pos=a, end_pos=b, entity_type="LOC", entity_nm="Я")
        for a, b in [(None, 2), (3, 1), (50, 2**30)]
    ]
    edge_case_texts = [
        (-1, "😀 Я", False, invalid_spans),
        (-2, "", False, []),
        (-3, " \n", True, []),
    ]
    return write_export(
        tmp_path_factory.mktemp("blinded"), labeled_texts=texts + edge_case_texts
    )


def test_extracts_spans_by_code_point_from_long_text(spark):
    spans = [dict(start_pos=None, end_pos=1)] + [
        dict(start_pos=7 * n + 2, end_pos=7 * n + 6) for n in range(100_000)
    ]
    spans_df = labels.labeled_spans(
        make_df(spark, LABELED_TEXTS, [(1, "😀 Осло\n" * 100_000, False, spans)])
    )
    summary_df = spans_df.groupBy("surface").agg(
        F.min("span_no"), F.max("span_no"), F.count("*")
    )
    assert rows(summary_df) == [("Осло", 2, 100_001, 100_000)]


def test_predicted_spans_meet_f1_threshold_and_do_not_overlap(
    spark, blinded_export, held_out
):
    predicted = sorted(rows(tagging.tagger_train(spark, blinded_export)))
    labeled = {
        (text_id, span["start_pos"], span["end_pos"], span["entity_type"])
        for (text_id, _), span in held_out.items()
    }
    assert 2 * len(labeled & set(predicted)) / (len(labeled) + len(predicted)) >= 0.85
    assert all(start < end for _, start, end, _ in predicted)
    assert all(
        prev[0] != curr[0] or prev[2] <= curr[1] for prev, curr in pairwise(predicted)
    )


def test_span_finder_generalizes_to_unseen_word_shapes(spark, medium_export, tmp_path):
    span_finder.train(Export(spark, medium_export).read(LABELED_TEXTS), str(tmp_path))
    names = ["Мегафон", "МегаФон", "РусГидро", "S7"]
    texts = [(name, f"Об этом сообщила компания «{name}».") for name in names]
    spans_df = span_finder.find_spans(
        spark.createDataFrame(texts, ["text_id", "text"]), str(tmp_path)
    )
    assert {(name, name) for name in names} <= set(rows(spans_df, "text_id", "surface"))


def test_long_or_distant_context_words_are_not_truncated(spark):
    text = f"{'я' * 90}{' ' * 90}«Осло»{'.' * 90}из-за"
    spans = [
        dict(start_pos=start, end_pos=end)
        for start, end in [(181, 185), (0, 2), (279, 281)]
    ]
    spans_df = labels.labeled_spans(
        make_df(spark, LABELED_TEXTS, [(1, text, False, spans)])
    )
    assert rows(spans_df, "previous_word", "sign_before", "surface", "next_word") == [
        ("я" * 90, "«", "Осло", "из-за"),
        ("", "", "яя", "я" * 88),
        ("из-", "-", "за", ""),
    ]


def test_predicts_entity_types_given_only_span_offsets(spark, blinded_export, held_out):
    actual = rows(tagging.entity_type_model(spark, blinded_export))
    assert {row[:2]: row[2] for row in actual} == {
        key: span["surface"] for key, span in held_out.items()
    }
    assert mean(row[3] == held_out[row[:2]]["entity_type"] for row in actual) >= 0.9
    assert all(0 <= row[4] <= 1 for row in actual)


def test_normalizes_held_out_names(spark, medium_export, held_out):
    actual = rows(tagging.name_normal_forms(spark, medium_export))
    assert {row[:2]: row[2] for row in actual} == {
        key: span["surface"] for key, span in held_out.items()
    }
    eval_pairs = [(row[3], held_out[row[:2]]["entity_nm"]) for row in actual]
    assert (
        mean(
            predicted.upper() == label.upper()
            for predicted, label in eval_pairs
            if label is not None
        )
        >= 0.9
    )


def test_trained_tagger_largely_agrees_with_gazetteer(spark, medium_export, tables):
    actual = rows(tagging.tagger_feeds_to_stage(spark, medium_export))
    gazetteer_matches = {
        (file_name, item_no, name.upper(), entity_type, *news)
        for *news, name, entity_type, file_name, item_no in build_stage_rows(
            tables["feed_files"], tables["gazetteer"]
        )
    }
    assert len({row[:4] for row in actual}) == len(actual)
    assert len(gazetteer_matches & set(actual)) >= 0.7 * max(
        len(gazetteer_matches), len(actual)
    )


def test_forecast_can_exceed_last_month_total_and_trains_on_old_history(
    spark, tmp_path
):
    cutoff = date(2024, 3, 3)
    old_rows = [
        (1, cutoff - timedelta(weeks=60 - week), 100 * 3**week) for week in range(20)
    ]
    recent_rows = [
        (2, cutoff - timedelta(weeks=3 - week), 8100 * 3**week) for week in range(4)
    ]
    history_df = spark.createDataFrame(
        old_rows + recent_rows, "entity_id bigint, news_date date, mention_qnt bigint"
    )
    forecast.train(history_df, old_rows[-1][1], str(tmp_path))
    [(predicted,)] = rows(
        forecast.predict(history_df, cutoff, str(tmp_path)), "predicted_qnt"
    )
    assert predicted == pytest.approx(8100 * 3**4, rel=0.05) and predicted > sum(
        row[2] for row in recent_rows
    )
    forecast.train(
        history_df.filter("entity_id = 1"),
        cutoff,
        str(tmp_path / "from old weeks alone"),
    )


def test_additional_topic_iterations_do_not_reshuffle_links(
    spark, without_broadcasts, tmp_path
):
    links_df = spark.range(120_000).selectExpr(
        "id DIV 4 AS news_id", "id % 199 AS entity_id"
    )
    shuffled_row_counts = []
    for iterations in (1, 3):
        with stages_run(spark) as stages:
            topics.train(
                links_df,
                2,
                str(tmp_path / str(iterations)),
                tolerance=0,
                max_iterations=iterations,
            )
        shuffled_row_counts.append(count_shuffled_rows(stages))
    assert 0 < shuffled_row_counts[1] - shuffled_row_counts[0] < 2000


def test_saved_model_assigns_topics_to_unseen_news(spark, tmp_path):
    links = [(news_id, news_id % 2 * 10 + e) for news_id in range(20) for e in range(3)]
    topics.train(make_df(spark, LINKS, links), 2, str(tmp_path))
    unseen_df = make_df(
        spark, LINKS, [(100, 0), (101, 1), (101, 999), (102, 11), (103, 999)]
    )
    topic = dict(
        rows(topics.assign_topics(unseen_df, str(tmp_path)), "news_id", "topic")
    )
    assert topic[100] == topic[101] != topic[102] and topic[103] in (0, 1)
    top_entities_df = spark.read.parquet(str(tmp_path / "leading_entities")).filter(
        f"rank <= 3 AND topic = {topic[102]}"
    )
    assert sorted(rows(top_entities_df, "entity_id")) == [(10,), (11,), (12,)]


def test_span_extraction_has_bounded_peak_memory():
    words = [f"w{i}" for i in range(5_001)]
    texts = pa.array([f"in {word} now{'.' * 1000}" for word in words])
    spans = pa.array([[{"start_pos": 3, "end_pos": 3 + len(word)}] for word in words])
    excerpts, peak_bytes = measure_peak_memory(lambda: labels._excerpts(texts, spans))
    expected = [
        [
            {
                "previous_word": "in",
                "sign_before": " ",
                "surface": word,
                "next_word": "now",
            }
        ]
        for word in words
    ]
    assert excerpts.to_pylist() == expected and peak_bytes < texts.nbytes / 4


def test_udf_receives_labeled_texts_in_small_batches(spark, tmp_path, monkeypatch):
    original_excerpts = labels._excerpts

    def extract_with_size_limit(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        if texts.nbytes > 5_000_000:
            raise MemoryError(f"A batch of {texts.nbytes} bytes")
        return original_excerpts(texts, span_lists)

    text = "Rome " + "x" * 100_000
    spans = [{"start_pos": 0, "end_pos": 4}]
    export = write_export(
        tmp_path,
        labeled_texts=[(text_id, text, False, spans) for text_id in range(400)],
    )
    monkeypatch.setattr(labels, "_excerpts", extract_with_size_limit)
    spans_df = labels.labeled_spans(
        Export(spark.newSession(), export).read(LABELED_TEXTS)
    )
    assert rows(spans_df, "surface") == [("Rome",)] * 400
