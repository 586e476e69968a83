"""Token counts as an exact histogram of document lengths.

The corpus is tokenized once. The histogram has one row per distinct length, fewer than sqrt(2 * total tokens),
and its suffix sums give totals, quantiles and truncated totals for any context limit.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from mentionmill.llm.batches import map_texts
from mentionmill.llm.corpus import read_vocabulary
from mentionmill.operators.partitioning import ensure_parallelism

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"""
# Python treats U+001C to U+001F as whitespace; Unicode and the tokenizer do not.
_LONG_WHITESPACE = re.compile(r"[^\S\x1c-\x1f]{100,}")
# SPLIT_PATTERN overflows the regex engine's stack on a non-trailing run of about a million whitespace characters.
SAFE_CHARS = 200_000


def _count_tokens(encoding: Encoding, text: str) -> int:
    # The pattern already splits before the last whitespace character preceding a word, so chunking there
    # does not change the tokens.
    whitespace_runs = _LONG_WHITESPACE.finditer(text) if len(text) > SAFE_CHARS else ()
    boundaries = [
        0,
        *(run.end() - 1 for run in whitespace_runs if run.end() < len(text)),
        len(text),
    ]
    return sum(
        len(encoding.encode_ordinary(text[start:end]))
        for start, end in pairwise(boundaries)
    )


def token_count(text: Column | str, ranks_file: str | Path) -> Column:
    """Count the tokens in the full text using a byte-level ``tiktoken`` rank file. Null counts as 0.

    Special token strings are encoded as ordinary text.
    """
    lines = map(bytes.split, read_vocabulary(ranks_file).splitlines())
    ranks = SparkSession.active().sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )

    def make_token_counter():
        encoding = Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        return lambda texts: pa.array(
            [_count_tokens(encoding, text or "") for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(text, make_token_counter, "bigint")


def length_histogram(
    documents: DataFrame, ranks_file: str | Path, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``documents`` by ``group_cols`` and length ``n_tokens``, and add these statistics:

    * ``documents_at_least`` and ``tokens_at_least``: document and token counts at this length or longer;
    * ``total_documents`` and ``total_tokens``: totals for the group;
    * ``share_at_most``: the fraction of documents of this length or shorter;
    * ``truncated_tokens``: the tokens remaining if every document is truncated to this length.

    Null and empty texts have length 0, duplicate rows are each counted, and null keys form their own group.
    Empty input produces empty output.
    """
    lengths = ensure_parallelism(documents.select(*group_cols, "text")).select(
        *group_cols, token_count("text", ranks_file).alias("n_tokens")
    )
    group_window = Window.partitionBy(*group_cols)
    descending_window = group_window.orderBy(F.desc("n_tokens"))
    token_sum = F.sum(F.col("n_tokens") * F.col("documents"))
    window_sums = {
        "documents_at_least": F.sum("documents").over(descending_window),
        "tokens_at_least": token_sum.over(descending_window),
        "total_documents": F.sum("documents").over(group_window),
        "total_tokens": token_sum.over(group_window),
    }
    return (
        lengths.groupBy(*group_cols, "n_tokens")
        .agg(F.count("*").alias("documents"))
        .withColumns(window_sums)
        .withColumn(
            "share_at_most",
            F.expr(
                "(total_documents - documents_at_least + documents) / total_documents"
            ),
        )
        .withColumn(
            "truncated_tokens",
            F.expr("total_tokens - tokens_at_least + n_tokens * documents_at_least"),
        )
    )


def length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return, per group, the smallest length whose cumulative fraction of documents reaches each ``quantile``."""
    exploded_df = histogram.withColumn(
        "quantile", F.explode(F.lit(list(quantiles)).cast("array<double>"))
    )
    return (
        exploded_df.filter("share_at_most >= quantile")
        .groupBy(*group_cols, "quantile")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` per group and ``context_limit``."""
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(*group_cols, "context_limit", "total_tokens")
        .agg(
            F.expr(
                "max(if(n_tokens > context_limit, documents_at_least, 0)) AS documents_cut"
            ),
            F.expr(
                "max(if(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"
            ),
        )
        .withColumn(
            "tokens_lost", F.expr("their_tokens - context_limit * documents_cut")
        )
        .withColumn("tokens_kept", F.expr("total_tokens - tokens_lost"))
        .select(
            *group_cols, "context_limit", "documents_cut", "tokens_kept", "tokens_lost"
        )
    )
