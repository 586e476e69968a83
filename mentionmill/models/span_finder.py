"""Named entity recognition: detect entity spans in a text and classify their types.

Uses BIO tagging: each token is outside an entity (O), begins an entity of some type (B-<type>), or is inside one (I).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.functions.text import WORD_CHARACTERS, text_suffix, shape
from mentionmill.models.classifier import Classifier, named_features
from mentionmill.models.labels import precision_recall_f1, labeled_spans, plain_texts
from mentionmill.operators.partitioning import get_partition_count

OUTSIDE, INSIDE, BEGINS = "O", "I", "B-"
SPAN_COLUMNS = ["text_id", "start_pos", "end_pos", "entity_type"]

# Matches a word or a single symbol plus trailing whitespace, so the matches concatenate to the original text.
_TOKEN_PATTERN = rf"(?U)(?:[{WORD_CHARACTERS}\p{{M}}]+|\S)\s*|\s+"


def _tokenize(texts: DataFrame) -> DataFrame:
    """Split (text_id, text) rows into one row per token, with its offsets, word shape and neighbouring tokens."""
    token_window = Window.partitionBy("text_id").orderBy("place")
    length = F.length("piece")
    tokens = (
        texts.repartition(get_partition_count(texts), "text_id")
        .select(
            "text_id",
            F.posexplode_outer(
                F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
            ).alias("place", "piece"),
        )
        .withColumn(
            "start_pos", (F.sum(length).over(token_window) - length).cast("int")
        )
        .withColumn("token", F.regexp_extract("piece", r"(?U)^\S*", 0))
        .filter(F.col("token") != "")
        .withColumns({"word": F.lower("token"), "shape": shape("token")})
    )

    context_columns = {
        f"{prefix}_{column}": F.lead(column, offset, "").over(token_window)
        for prefix, offset in (("earlier", -2), ("previous", -1), ("next", 1))
        for column in ("word", "shape")
    }
    return tokens.withColumns(
        {"end_pos": F.col("start_pos") + F.length("token"), **context_columns}
    ).drop("token")


def _with_features(tokens: DataFrame) -> DataFrame:
    """Add a ``features`` column built from each token and its neighbours.

    Most features use only the first character of the word shape, so they generalise to shapes unseen in training.
    """
    shape_prefix = F.left("shape", F.lit(1))
    features = named_features(
        word=F.col("word"),
        **{
            f"end{length}": F.concat(shape_prefix, text_suffix("word", length))
            for length in (2, 3, 4)
        },
        shape=F.col("shape"),
        shapes_before=F.concat_ws(" ", "previous_shape", shape_prefix),
        shapes_around=F.concat_ws(" ", "previous_shape", shape_prefix, "next_shape"),
        shapes_further=F.concat_ws(
            " ", "earlier_shape", "previous_shape", shape_prefix
        ),
        previous=F.concat(shape_prefix, "previous_word"),
        previous_end=F.concat(
            "previous_shape", text_suffix("previous_word", 3), shape_prefix
        ),
        before_previous=F.concat("earlier_word", "previous_shape"),
        next_end=F.concat(shape_prefix, "next_shape", text_suffix("next_word", 3)),
    )
    return tokens.withColumn("features", features)


def _typed_spans(labeled: DataFrame) -> DataFrame:
    return labeled_spans(labeled).filter(F.col("entity_type").isNotNull())


def train(labeled: DataFrame, model_dir: str) -> None:
    """Train the token classifier on labelled texts and save it to a new directory."""
    spans = _typed_spans(labeled).filter(F.col("surface") != "")
    span_offsets = spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("surface") - 1))
    )
    label = F.when(
        F.col("offset") == 0, F.concat(F.lit(BEGINS), "entity_type")
    ).otherwise(INSIDE)
    labels = span_offsets.select(
        "text_id",
        (F.col("start_pos") + F.col("offset")).alias("start_pos"),
        label.alias("label"),
    )
    examples = _tokenize(plain_texts(labeled)).join(
        labels, ["text_id", "start_pos"], "left"
    )
    Classifier.train(_with_features(examples.fillna(OUTSIDE, ["label"])), model_dir)


def find_spans(texts: DataFrame, model_dir: str) -> DataFrame:
    """Predict non-overlapping spans and their ``surface`` text for (text_id, text) rows using the saved model."""
    predictions = Classifier.load(texts.sparkSession, model_dir).predict(
        _with_features(_tokenize(texts))
    )
    token_window = Window.partitionBy("text_id").orderBy("place")
    is_continuation = (F.col("label") == INSIDE) & (
        F.col("place") == F.lag("place").over(token_window) + 1
    )
    span_tokens = (
        predictions.withColumn("breaks", ~is_continuation)
        .withColumn("run", F.count_if("breaks").over(token_window))
        .filter(F.col("label") != OUTSIDE)
    )
    begin_tag_type = F.when(
        F.col("label") != INSIDE, F.substr("label", F.lit(len(BEGINS) + 1))
    )
    token_texts = F.sort_array(F.collect_list(F.struct("place", "piece")))["piece"]
    spans = span_tokens.groupBy("text_id", "run").agg(
        F.min("start_pos").alias("start_pos"),
        F.max("end_pos").alias("end_pos"),
        F.max(begin_tag_type).alias("entity_type"),
        F.left(
            F.array_join(token_texts, ""), F.max("end_pos") - F.min("start_pos")
        ).alias("surface"),
    )
    return spans.filter(F.col("entity_type").isNotNull()).drop("run")


def score(labeled: DataFrame, predicted_spans: DataFrame) -> DataFrame:
    """Compute precision, recall and F1. A prediction is correct if its offsets and type match a labelled span."""
    return precision_recall_f1(
        _typed_spans(labeled).select(*SPAN_COLUMNS),
        predicted_spans.select(*SPAN_COLUMNS),
    )
