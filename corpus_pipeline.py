"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages but the last preserve the input schema, including extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from mentionmill.llm import bpe, language_id, mixing, simhash, substrings
from mentionmill.llm.corpus import read_table, tokenizer_file
from mentionmill.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER
from mentionmill.sources.scratch import scratch_scope, settled


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no dominant known language.

    Null texts, texts without letters and texts in an unknown script are dropped. Missing labels or ids and
    duplicate rows do not cause a drop. An unknown language in a known script is classified as the closest known one.
    """
    return language_id.filter_by_language_score(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster; null ids sort last.

    Exact duplicates belong to the same cluster, as do all null and blank texts.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents left empty as a result.

    ``n_chars`` is updated to match. Rows without text or id are unchanged, and rows that share an id are not
    deduplicated against each other.
    """
    return substrings.remove_duplicate_substrings(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, keep, truncate or drop documents so that each source, including null, meets its target weight.

    An upsampled document appears as multiple rows with the same id. Documents without words are never sampled.
    """
    return mixing.apply_mix(
        mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and the text ``decoded`` from those tokens.

    Null or blank texts produce no tokens. Duplicate rows are preserved.
    """
    tokenizer = bpe.WordBpe(tokenizer_file(WORD_TOKENIZER))
    # Materialize between encoding and decoding so that each task needs one Python worker instead of two.
    encoded = settled(
        bpe.encode(docs, tokenizer).selectExpr(
            "doc_id", "bigint(size(ids)) AS n_tokens", "ids"
        )
    )
    return bpe.decode(encoded.withColumn("token_ids", encoded["ids"]), tokenizer)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing intermediate results as Parquet in shared scratch space.

    Only the final stage's files are retained, until the session ends.
    """
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir)
    outer_context = copy_context()
    with scratch_scope(spark):
        for stage in upstream_stages:
            docs = settled(stage(spark, docs, sf_dir))
        return outer_context.run(settled, final_stage(spark, docs, sf_dir))
