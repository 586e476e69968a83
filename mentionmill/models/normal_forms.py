"""Lemmatise inflected names using learned suffix replacement rules.

Each word is normalised by stripping one suffix and appending another. The model is a lookup table
of the most frequent rule for each context, ranging from the whole word down to its last letter.
Prediction uses the most specific context seen in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionmill.functions.text import text_suffix
from mentionmill.models.labels import accuracy
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    get_partition_count,
)
from mentionmill.sources.scratch import materialize

_RULE_SCHEMA = "context string, cut int, added string"


def _split_words(col_name: str) -> Column:
    return F.regexp_extract_all(col_name, F.lit(r"(?U)\S+"), 0)


def _explode_words(names: DataFrame) -> DataFrame:
    """Explode each ``surface`` into words, adding a positional ``role`` and another word's suffix as ``partner``.

    The words of a name agree in grammatical case and gender, so one word's suffix helps predict another's.
    """
    repartitioned_df = names.repartition(get_partition_count(names), "surface")
    words = repartitioned_df.withColumn("words", _split_words("surface")).select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    is_multiword = F.size("words") > 1
    role = F.concat_ws(
        " ", F.least("place", F.lit(2)).cast("string"), is_multiword.cast("string")
    )
    partner_suffix = F.when(F.col("place") > 0, text_suffix(F.get("words", 0), 3)).when(
        is_multiword, text_suffix("surface", 1)
    )
    return words.withColumns(
        {"lowered": F.lower("word"), "role": role, "partner": F.lower(partner_suffix)}
    ).drop("words")


def _explode_contexts(words: DataFrame) -> DataFrame:
    """Explode each word into its backoff contexts, most specific first, with the suffix length in ``letters``."""
    role_cols = ["role"]
    word_length = F.length("lowered")
    type_cols = [*role_cols, "entity_type"]
    agreement_cols = [*role_cols, "entity_type", "partner"]
    backoff_levels = [
        (word_length, agreement_cols),
        (word_length, role_cols),
        (3, agreement_cols),
        (2, agreement_cols),
        (2, type_cols),
        (1, type_cols),
        (2, role_cols),
    ]
    contexts = (
        F.struct(
            F.lit(level).alias("level"),
            F.lit(suffix_length).alias("letters"),
            F.concat_ws(
                " ",
                F.lit(str(level)),
                F.right("lowered", F.lit(suffix_length)),
                *context_cols,
            ).alias("context"),
        )
        for level, (suffix_length, context_cols) in enumerate(backoff_levels)
    )
    return words.select("*", F.inline(F.array(*contexts)))


def train(spans: DataFrame, model_dir: str) -> None:
    """Train on the labelled spans that have a normal form, and save the model to a new directory."""
    examples = spans.groupBy("surface", "entity_type", "entity_nm").count()
    aligned_words = _explode_words(
        examples.filter(
            F.size(_split_words("entity_nm")) == F.size(_split_words("surface"))
        )
    )
    suffix_edits = (
        aligned_words.withColumn(
            "normal", F.lower(F.get(_split_words("entity_nm"), "place"))
        )
        .withColumn(
            "kept",
            F.expr(
                "size(filter(sequence(1, length(lowered)), n -> startswith(normal, left(lowered, n))))"
            ),
        )
        .withColumns(
            {
                "cut": F.length("lowered") - F.col("kept"),
                "added": F.substr("normal", F.col("kept") + 1),
            }
        )
    )
    rule_counts = (
        _explode_contexts(suffix_edits)
        .filter("cut <= letters")
        .groupBy("context", "cut", "added")
        .agg(F.sum("count").alias("votes"))
    )
    best_rules = rule_counts.groupBy("context").agg(
        F.min(F.struct(-F.col("votes"), "cut", "added")).alias("rule")
    )
    best_rules.select("context", "rule.cut", "rule.added").write.parquet(
        f"{model_dir}/endings"
    )


def normalise(spans: DataFrame, model_dir: str) -> DataFrame:
    """Add ``normal_form`` to each (surface, entity_type) row. Words with no matching context are left unchanged."""
    rules = spans.sparkSession.read.schema(_RULE_SCHEMA).parquet(f"{model_dir}/endings")
    keyed_spans = spans.withColumn("name", F.struct("surface", "entity_type"))
    contexts = _explode_contexts(
        _explode_words(keyed_spans.select("name", "surface", "entity_type").distinct())
    )
    matched_rule = F.when(F.col("cut").isNotNull(), F.struct("level", "cut", "added"))
    words_with_rules = (
        broadcast_or_salted_join(contexts, rules, "context", "left")
        .groupBy("surface", "name", "place", "word")
        .agg(F.min(matched_rule).alias("rule"))
    )
    normalised_word = F.expr(
        "left(word, length(word) - rule.cut) || if(word = upper(word), upper(rule.added), rule.added)"
    )
    ordered_words = F.sort_array(
        F.collect_list(
            F.struct("place", F.coalesce(normalised_word, "word").alias("normal"))
        )
    )
    forms = words_with_rules.groupBy("surface", "name").agg(
        F.array_join(ordered_words["normal"], " ").alias("normal_form")
    )
    return keyed_spans.join(materialize(forms.drop("surface")), "name").drop("name")


def score(normalised_spans: DataFrame) -> DataFrame:
    """Compute the case-insensitive accuracy of the predicted normal forms against the labels."""
    return accuracy(normalised_spans, F.upper("normal_form") == F.upper("entity_nm"))
