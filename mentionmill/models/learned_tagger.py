"""A tagger for the staging jobs that detects, classifies and normalises names, including out-of-dictionary ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.models import normal_forms, span_finder
from mentionmill.models.labels import labeled_spans
from mentionmill.operators.tagging import Tagged, Tagger
from mentionmill.session import run_concurrently
from mentionmill.sources.scratch import materialize


def train(labeled_df: DataFrame, model_dir: str) -> None:
    """Train the span and normalisation models on labelled texts, and save them to a new directory."""
    run_concurrently(
        labeled_df.sparkSession,
        lambda: span_finder.train(labeled_df, f"{model_dir}/spans"),
        lambda: normal_forms.train(
            labeled_spans(labeled_df), f"{model_dir}/normal_forms"
        ),
    )


def load_tagger(model_dir: str) -> Tagger:
    """Return a tagger that uses the models saved by ``train`` and outputs uppercase names."""

    def tag_texts(texts: DataFrame) -> Tagged:
        spans = materialize(span_finder.find_spans(texts, f"{model_dir}/spans"))
        normalised_spans = normal_forms.normalise(spans, f"{model_dir}/normal_forms")
        names = normalised_spans.select(
            "text_id", F.upper("normal_form").alias("entity_nm"), "entity_type"
        )
        return Tagged(names.filter("entity_nm != '' AND entity_type != ''").distinct())

    return tag_texts
