"""Classify entities as locations, organisations or people from their name and surrounding words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.functions.text import text_suffix, shape
from mentionmill.models.classifier import Classifier, named_features
from mentionmill.models.labels import accuracy


def _with_features(spans: DataFrame) -> DataFrame:
    name = F.lower("surface")
    first_word = F.substring_index(name, " ", 1)
    features = named_features(
        name=name,
        stem=F.left(name, F.lit(7)),
        shape=shape("surface"),
        sign_before=F.lower("sign_before"),
        previous=F.lower("previous_word"),
        next=F.lower("next_word"),
        **{f"end{length}": text_suffix(name, length) for length in (2, 3, 4)},
        **{
            f"first_end{length}": text_suffix(first_word, length)
            for length in (2, 3, 4)
        },
        # The two characters before a one- or two-letter case ending.
        **{
            f"inner{length}": F.left(text_suffix(first_word, length + 2), F.lit(2))
            for length in (1, 2)
        },
    )
    return spans.withColumn("features", features)


def train(spans: DataFrame, model_dir: str) -> None:
    """Train on the labelled spans that have an entity type, and save the model to a new directory."""
    examples = _with_features(spans.filter(F.col("entity_type").isNotNull()))
    Classifier.train(examples.withColumnRenamed("entity_type", "label"), model_dir)


def predict(spans: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` to each span using the saved model."""
    classifier = Classifier.load(spans.sparkSession, model_dir)
    return classifier.predict(_with_features(spans)).withColumnRenamed(
        "label", "predicted_type"
    )


def score(predictions: DataFrame) -> DataFrame:
    """Compute accuracy for each labelled entity type."""
    labeled_df = predictions.filter(F.col("entity_type").isNotNull())
    return accuracy(
        labeled_df, F.col("predicted_type") == F.col("entity_type"), "entity_type"
    )
