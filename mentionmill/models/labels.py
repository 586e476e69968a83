"""Utilities for processing hand-labelled texts and evaluating tagger predictions against them."""

from __future__ import annotations

import logging
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionmill.functions.text import normalize_phrase
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    ensure_parallelism,
)
from mentionmill.session import limit_batch_bytes
from mentionmill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Spans use far more memory as Python objects, so limit how many texts a task converts at a time.
EXCERPT_BATCH_SIZE = 200

_WORD = re.compile(r"(?:[^\W_]|-)++")
_EXCERPT_FIELDS = ("previous_word", "sign_before", "surface", "next_word")


def plain_texts(labeled_df: DataFrame) -> DataFrame:
    """Return the (text_id, text) rows that taggers take as input."""
    return ensure_parallelism(
        labeled_df.select("text_id", F.col("news_text").alias("text"))
    )


def _extract_excerpts(
    text: str, spans: list[dict]
) -> Iterator[tuple[str, str, str, str]]:
    word_starts, word_ends = zip(
        (-1, 0), *(word.span() for word in _WORD.finditer(text)), (len(text), 2**31)
    )
    for span in spans:
        start = max(span["start_pos"], 0)
        end = max(span["end_pos"], 0)
        previous_index = bisect_left(word_starts, start) - 1
        next_index = bisect_right(word_ends, end)
        previous_word = text[
            word_starts[previous_index] : min(word_ends[previous_index], start)
        ]
        next_word = text[max(word_starts[next_index], end) : word_ends[next_index]]
        yield previous_word, text[max(start - 1, 0) : start], text[start:end], next_word


def _excerpts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    result_type = pa.list_(pa.struct([(name, pa.string()) for name in _EXCERPT_FIELDS]))
    chunks = []
    for start in range(0, len(texts), EXCERPT_BATCH_SIZE):
        batch_columns = (
            column.slice(start, EXCERPT_BATCH_SIZE).to_pylist()
            for column in (texts, span_lists)
        )
        chunks.append(
            pa.array(
                [
                    list(_extract_excerpts(text, spans))
                    for text, spans in zip(*batch_columns)
                ],
                result_type,
            )
        )
    return pa.chunked_array(chunks, result_type).combine_chunks()


def labeled_spans(labeled_df: DataFrame) -> DataFrame:
    """Return one row per span with non-null offsets, including its number, ``surface`` and adjacent words.

    Substrings are extracted in Python because Spark's ``substring`` rescans the text from the start for every span.
    """
    limit_batch_bytes(labeled_df.sparkSession)
    numbered_spans = F.transform(
        "spans", lambda span, index: span.withField("span_no", index + 1)
    )
    spans_with_offsets = F.filter(
        numbered_spans,
        lambda span: span["start_pos"].isNotNull() & span["end_pos"].isNotNull(),
    )
    excerpts_udf = F.arrow_udf(
        _excerpts,
        f"array<struct<{', '.join(f'{name}: string' for name in _EXCERPT_FIELDS)}>>",
    )
    return (
        ensure_parallelism(labeled_df)
        .withColumn("span", spans_with_offsets)
        .withColumn("excerpt", excerpts_udf("news_text", "span"))
        .select("text_id", F.inline(F.arrays_zip("span", "excerpt")))
        .select("text_id", "span.*", "excerpt.*")
    )


def precision_recall_f1(
    labeled_df: DataFrame, predictions: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute precision, recall and F1 of distinct predictions against the labels, overall or by ``group_cols``."""
    combined_df = labeled_df.withColumn("is_found", F.lit(False)).unionByName(
        predictions.withColumn("is_found", F.lit(True))
    )
    match_flags = combined_df.groupBy(*predictions.columns).agg(
        F.bool_or(~F.col("is_found")).alias("labeled"),
        F.bool_or("is_found").alias("found"),
    )
    counts = match_flags.groupBy(*group_cols).agg(
        F.count_if("labeled").alias("labeled_count"),
        F.count_if("found").alias("found_count"),
        F.count_if(F.col("labeled") & F.col("found")).alias("correct_count"),
    )
    return counts.withColumns(
        {
            "precision_score": F.try_divide("correct_count", "found_count"),
            "recall_score": F.try_divide("correct_count", "labeled_count"),
            "f1_score": F.expr(
                "try_divide(2 * correct_count, found_count + labeled_count)"
            ),
        }
    )


def score_names(labeled_df: DataFrame, names: DataFrame) -> DataFrame:
    """Score (text_id, entity_nm, entity_type) rows against the labels per type, matching names case-insensitively."""
    match_cols = "text_id", F.upper("entity_nm").alias("entity_name"), "entity_type"
    ground_truth = (
        labeled_df.select("text_id", F.inline("spans")).select(*match_cols).dropna()
    )
    return precision_recall_f1(ground_truth, names.select(*match_cols), "entity_type")


def find_missing_surface_forms(
    labeled_df: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return labelled surface forms missing from the gazetteer for their name and type, ready to be added to it."""
    join_keys = ["surface_form", "entity_nm", "entity_type"]

    def normalise_entries(df: DataFrame, surface_col: str) -> DataFrame:
        return df.withColumns(
            {
                "surface_form": normalize_phrase(surface_col),
                "entity_nm": F.upper("entity_nm"),
            }
        )

    labeled_entries = normalise_entries(
        labeled_spans(labeled_df).dropna(subset=join_keys[1:]), "surface"
    )
    entry_counts = materialize(
        labeled_entries.groupBy(*join_keys).agg(
            F.count_distinct("text_id").alias("text_count")
        )
    )
    return broadcast_or_salted_join(
        entry_counts.filter("surface_form != ''"),
        normalise_entries(gazetteer, "surface_form"),
        join_keys,
        "left_anti",
    )


def extend_gazetteer(gazetteer: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Add a gazetteer entry for each complete labelled span whose surface form is not listed under any name."""
    existing_forms = gazetteer.dropna().select(
        normalize_phrase("surface_form").alias("form")
    )
    spans = labeled_spans(labeled_df).filter(
        "start_pos >= 0 AND length(surface) = end_pos - start_pos"
    )
    labeled_entries = (
        spans.selectExpr("surface AS surface_form", "entity_nm", "entity_type")
        .dropna()
        .distinct()
    )
    new_entries = broadcast_or_salted_join(
        labeled_entries.withColumn("form", normalize_phrase("surface_form")),
        existing_forms,
        "form",
        "left_anti",
    )
    return gazetteer.unionByName(new_entries.drop("form"))


def accuracy(df: DataFrame, is_correct: Column, *group_cols: str) -> DataFrame:
    """Compute the fraction of correct rows, ignoring those where ``is_correct`` is null."""
    return df.groupBy(*group_cols).agg(
        F.count(is_correct).alias("judged"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def save_and_log_scores(scores: DataFrame, model_dir: str) -> None:
    """Write a small DataFrame of scores to the model directory and log each row."""
    path = f"{model_dir}/scores"
    scores.write.parquet(path)
    for row in scores.sparkSession.read.schema(scores.schema).parquet(path).collect():
        log.info("Scores of %s: %s", model_dir, row.asDict())
