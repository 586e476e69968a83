"""Allow or block URLs by host and path rules, using an equi-join instead of pattern matching.

Each URL is expanded into lookup expressions: every combination of a host suffix and a path prefix.
Expressions are joined to rules on a SHA-256 prefix, and matches are verified against the full digest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionmill.operators.partitioning import broadcast_or_salted_join
from mentionmill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate rules by host and path, and compute each rule's digest, host depth and path length."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    normalised_rules = rules.select(
        host.alias("host"), path.alias("path"), "verdict"
    ).dropna()
    return materialize(
        normalised_rules.groupBy("host", "path")
        .agg(F.bool_or(F.col("verdict") != ALLOW).alias("blocks"))
        .filter("path = '' OR startswith(path, '/')")
        .withColumn("rule", F.concat("host", "path"))
        .withColumn("rule_digest", _digest(F.col("rule")))
        .select(
            F.substring("rule_digest", 1, prefix_bytes).alias("prefix"),
            "rule_digest",
            "rule",
            "blocks",
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
        )
    )


def _hash_url_expressions(
    pages: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Hash each page's lookup expressions, limited to the host depths and path lengths present in the rules."""
    host_depths, path_lengths = (
        F.lit(values).cast("array<int>")
        for values in rules.agg(
            F.collect_set("labels"), F.collect_set("path_length")
        ).first()
    )
    parsed_urls = pages.select(
        "page",
        F.split(host_of("page.url"), r"\.").alias("host"),
        path_of("page.url").alias("path"),
    )
    host_suffixes = F.transform(
        F.filter(host_depths, lambda depth: depth <= F.size("host")),
        lambda depth: F.array_join(F.slice("host", -depth, depth), "."),
    )
    path_prefixes = F.transform(
        F.filter(path_lengths, lambda n: n <= F.length("path")),
        lambda n: F.left("path", n),
    )
    return (
        parsed_urls.select(
            "page",
            path_prefixes.alias("paths"),
            F.explode(host_suffixes).alias("suffix"),
        )
        .select("page", "suffix", F.explode_outer("paths").alias("path"))
        .select("page", _digest(F.concat("suffix", "path")).alias("digest"))
        .withColumn(
            "prefix", F.coalesce(F.substring("digest", 1, prefix_bytes), F.lit(b""))
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Match each ``url`` against the rules, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns; any verdict other than ``allow`` blocks. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host and then in favour of blocking. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A rule without a path matches every path. Rules without a host or verdict, or whose path does not start
    with a slash, are ignored. A null URL, or one without ``://``, has an empty host and path. Rows with null
    or duplicate IDs are each evaluated, other columns are ignored, and empty input produces empty output.
    """
    rules = _compile_rules(rules, prefix_bytes)
    pages = pages.select(F.struct("page_id", "url").alias("page"))
    # Prefilter on hash prefixes: they may fit in a broadcast when the full rules do not, and few expressions match.
    candidates = broadcast_or_salted_join(
        _hash_url_expressions(pages, rules, prefix_bytes),
        rules.select("prefix"),
        "prefix",
        "left_semi",
    )
    matches = broadcast_or_salted_join(candidates, rules, "prefix").filter(
        "digest = rule_digest"
    )
    best_matches = matches.groupBy("page").agg(
        F.expr("max_by((rule, blocks), (length(rule), labels)) AS winner")
    )
    verdict = (
        F.when(F.col("winner").isNull(), default)
        .when(F.col("winner.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return pages.join(best_matches, "page", "left").select(
        "page.page_id",
        host_of("page.url").alias("host"),
        path_of("page.url").alias("path"),
        "winner.rule",
        verdict.alias("verdict"),
    )
