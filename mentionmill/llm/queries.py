"""Queries that run the corpus operators with default settings on a directory of ``<table>.parquet`` tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.llm import (
    bpe,
    edit_fingerprints,
    language_id,
    licenses,
    mixing,
    neighbours,
    simhash,
    substrings,
    token_counts,
    url_filter,
)
from mentionmill.llm.corpus import lower_hex, read_table, tokenizer_file, words

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# One in FOLDS documents is held out from training, and one in QUERY_STRIDE vectors is used as a query.
FOLDS = 5
QUERY_STRIDE = 20
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, sf_dir))
    fingerprint = F.lpad(lower_hex("fingerprint"), 16, "0").alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id", "component_size")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language spans, using a model trained with a 20% holdout."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True)
    )
    documents_df = read_table(spark, sf_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = language_id.train(documents_df.filter("NOT held_out"))
    predictions_df = language_id.with_language(documents_df, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "spans")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th vector."""
    vectors_df = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors_df
    )


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    tokenizer = bpe.WordBpe(tokenizer_file(WORD_TOKENIZER, tokenizer_folder))
    encoded_df = bpe.encode(read_table(spark, sf_dir), tokenizer).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "ids",
    )
    return (
        bpe.decode(encoded_df, tokenizer)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages against earlier documents; return removed word counts and checksums of the remaining text."""
    removals_df = substrings.compute_substring_removals(
        read_table(spark, sf_dir).select("doc_id", "text")
    )
    deduplicated_text = F.concat_ws(" ", words(F.coalesce("new_text", "document.text")))
    return removals_df.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2(deduplicated_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) END AS passage
    FROM placed
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document, along with the strictest one."""
    return licenses.scan_licenses(read_table(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with round-robin source weights of 5, 2, 1."""
    documents_df = read_table(spark, sf_dir)
    plan_df = mixing.plan_mix(
        documents_df,
        mixing.cyclic_weights(documents_df, SOURCE_WEIGHTS),
        columns=["doc_id", "source"],
    )
    return plan_df.select(
        "document.doc_id", "size", "source_size", "target", "taken", "document.source"
    )


def token_lengths(
    spark: SparkSession, sf_dir: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and the effect of truncating at each length."""
    return token_counts.length_histogram(
        read_table(spark, sf_dir), tokenizer_file(BYTE_RANKS, tokenizer_folder)
    )


def edit_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's edit fingerprint and the smallest id in its near-duplicate component (5% edit threshold)."""
    clusters_df = edit_fingerprints.cluster_near_duplicates(read_table(spark, sf_dir))
    return clusters_df.withColumn("fingerprint", lower_hex("fingerprint"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    rules_df = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return url_filter.apply_url_rules(read_table(spark, sf_dir, "pages"), rules_df)


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
