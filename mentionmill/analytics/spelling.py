"""Fuzzy matching of entity names.

Entities are deduplicated by name and type into a single ``spelling`` before matching, so duplicate
names add no cost until the matches are joined back to entities.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.analytics.blocks import both_ways, large_groups, member_pairs
from mentionmill.analytics.components import with_root
from mentionmill.functions.arrays import matrix_to_list_array
from mentionmill.functions.text import trigrams
from mentionmill.operators.conform import ENTITY_KEY
from mentionmill.operators.curation import with_link_count
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    estimate_partition_count,
    ensure_parallelism,
    get_partition_count,
)
from mentionmill.operators.rules import Rules
from mentionmill.sources.scratch import materialize, settled

# Single-edit matches between shorter names produce too many false positives.
MIN_EDIT_LENGTH = 6

# With 40 bands of 4 hashes, a pair with similarity 0.6 becomes a candidate with probability 0.996.
BANDS = 40
BAND_HASHES = 4
# Number of bands whose buckets are held on disk at once.
BANDS_PER_BATCH = 20
# Above roughly this size, splitting a bucket is cheaper than comparing all its pairs.
HOT_BUCKET_SIZE = 4096
# Hot buckets are detected on the smallest sample that retains about this many names from each.
HOT_BUCKET_SAMPLES = 64


def _distinct_spellings(
    entity: DataFrame, min_length: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct (upper-cased name, type) pairs and the entities that map to them.

    Both DataFrames include ``spelling``, the minimum entity id for that name and type.
    """
    normalized = entity.dropna(subset=ENTITY_KEY).select(
        "entity_id", F.upper("entity_name").alias("entity_name"), "entity_type_id"
    )
    eligible = normalized.filter(F.length("entity_name") >= min_length)
    spellings = materialize(
        eligible.groupBy(*ENTITY_KEY).agg(F.min("entity_id").alias("spelling"))
    )
    return spellings, normalized.join(spellings, ENTITY_KEY)


def _with_names(pairs: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add ``name_a`` and ``name_b`` to (a, b) spelling pairs, keeping only pairs of the same entity type."""
    left = spellings.selectExpr(
        "spelling AS a", "entity_name AS name_a", "entity_type_id"
    )
    right = spellings.selectExpr(
        "spelling AS b", "entity_name AS name_b", "entity_type_id"
    )
    return pairs.join(left, "a").join(right, ["b", "entity_type_id"])


def _single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Find pairs of spellings with a Levenshtein distance of 1.

    Each name's single-character deletion variants are used as join keys. The same variant at the same
    position indicates a substitution, and a variant equal to another full name indicates an insertion.
    Only names that share a variant are compared, and their number is bounded by the alphabet size.
    """
    names = ensure_parallelism(
        spellings.filter(F.length("entity_name") >= MIN_EDIT_LENGTH)
    )
    # Position 0 represents the unmodified name.
    variant = F.expr("if(place = 0, entity_name, overlay(entity_name, '', place, 1))")
    variants = (
        names.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.length("entity_name")))
        )
        .select(
            F.xxhash64("entity_type_id", variant).alias("rest"), "spelling", "place"
        )
        .repartition(get_partition_count(names), "rest")
    )
    pairs = (
        variants.toDF("rest", "a", "place_a")
        .join(variants.toDF("rest", "b", "place_b").hint("merge"), "rest")
        .filter("a < b AND (place_a = place_b OR place_a = 0 OR place_b = 0)")
        .select("a", "b")
        .distinct()
    )
    return _with_names(pairs, spellings).filter(
        F.levenshtein("name_a", "name_b", 1) == 1
    )


def propose_synonyms(entity: DataFrame, links: DataFrame, rules: Rules) -> DataFrame:
    """Propose same-type entity pairs at edit distance 1 that no rule covers. The one with more links is the target."""
    spellings, members = _distinct_spellings(entity, MIN_EDIT_LENGTH)
    known_pairs = both_ways(rules.synonyms.toDF("a", "b")).toDF("name_a", "name_b")
    new_pairs = broadcast_or_salted_join(
        _single_edit_pairs(spellings), known_pairs, ["name_a", "name_b"], "left_anti"
    )
    sort_key = F.struct(
        "link_count",
        F.bitwise_not("entity_id").alias("seniority"),
        "entity_id",
        "entity_name",
    )
    ranked = materialize(
        with_link_count(members, links).select("spelling", sort_key.alias("standing"))
    )
    pairs = new_pairs.join(ranked.toDF("a", "one"), "a").join(
        ranked.toDF("b", "other"), "b"
    )
    synonym = F.least("one", "other")
    target = F.greatest("one", "other")
    return pairs.select(
        synonym["entity_id"].alias("synonym_id"),
        target["entity_id"].alias("target_id"),
        "entity_type_id",
        synonym["entity_name"].alias("synonym_name"),
        target["entity_name"].alias("target_name"),
        synonym["link_count"].alias("synonym_links"),
        target["link_count"].alias("target_links"),
    )


def group_aliases(entity: DataFrame, links: DataFrame, rules: Rules) -> DataFrame:
    """Group same-type entities into connected components linked by equal names, synonym rules or single edits."""
    spellings, members = _distinct_spellings(entity)
    targets = spellings.selectExpr(
        "entity_name AS target_name", "entity_type_id", "spelling AS b"
    )
    rule_matches = broadcast_or_salted_join(
        spellings, rules.synonyms, "entity_name"
    ).join(targets, ["target_name", "entity_type_id"])
    edges = (
        _single_edit_pairs(spellings)
        .select("a", "b")
        .unionByName(rule_matches.selectExpr("spelling AS a", "b"))
    )
    entity_spellings = entity.join(members, "entity_id", "left").selectExpr(
        "entity_id", "coalesce(spelling, entity_id) AS spelling"
    )
    components = materialize(
        with_link_count(with_root(entity_spellings, "spelling", edges), links)
    )
    groups = components.groupBy("root").agg(
        F.min("entity_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("link_count"), "entity_id"))["entity_id"].alias(
            "main_entity_id"
        ),
    )
    return (
        components.select("entity_id", "root")
        .join(materialize(groups), "root")
        .drop("root")
    )


def _hashes_and_starts(hashed_sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = hashed_sets.value_lengths().to_numpy()
    return (
        hashed_sets.flatten().to_numpy().view(np.uint64),
        np.cumsum(lengths) - lengths,
    )


def _band_keys(hashed_sets: pa.Array, bands: slice) -> pa.Array:
    """Compute the MinHash LSH keys of the given bands for non-empty sets of 64-bit hashes."""
    hashes, starts = _hashes_and_starts(hashed_sets)
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (BANDS, BAND_HASHES), np.uint64
    )[bands] | np.uint64(1)
    keys = np.zeros((len(multipliers), len(starts)), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        keys[band] ^= np.minimum.reduceat(hashes * multiplier, starts)
    return matrix_to_list_array(keys.view(np.int64).T)


def _bitmaps(hashed_sets: pa.Array) -> pa.Array:
    """Build a 128-bit bitmap (two 64-bit words) for each non-empty set, toggling one bit per hash."""
    hashes, starts = _hashes_and_starts(hashed_sets)
    masks = ((((hashes >> 6) & 1) ^ word) << (hashes & 63) for word in (0, 1))
    return matrix_to_list_array(
        np.column_stack([np.bitwise_xor.reduceat(bits, starts) for bits in masks]).view(
            np.int64
        )
    )


def _may_be_similar(threshold: float, column_template: str) -> Column:
    """Check if ``a`` and ``b`` can reach the threshold. Bitmap Hamming distance is a lower bound on differing trigrams."""
    (size_a, *bitmap_a), (size_b, *bitmap_b) = (
        [
            F.col(column_template.format(end=side, name=name))
            for name in ("size", "low", "high")
        ]
        for side in "ab"
    )
    distance = F.bit_count(bitmap_a[0].bitwiseXOR(bitmap_b[0])) + F.bit_count(
        bitmap_a[1].bitwiseXOR(bitmap_b[1])
    )
    return distance <= (size_a + size_b) * ((1 - threshold) / (1 + threshold) + 1e-9)


def _rarest_trigrams(grams: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each name's rarest trigrams that any two similar names share one (prefix filtering)."""
    exploded = grams.selectExpr(
        "spelling", "size(grams) AS size", "explode(grams) AS gram"
    )
    counted = broadcast_or_salted_join(
        exploded, materialize(exploded.groupBy("gram").count()), "gram"
    )
    ranked = counted.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("spelling").orderBy("count", "gram")),
    )
    return ranked.filter(F.expr("(size - place + 1) / size") >= threshold).select(
        "spelling", "gram"
    )


def _bucket_pairs(
    buckets: DataFrame, threshold: float, num_partitions: int
) -> DataFrame:
    partitioned = buckets.repartition(num_partitions, "bucket")
    left, right = (
        partitioned.toDF("bucket", side, f"size_{side}", f"low_{side}", f"high_{side}")
        for side in "ab"
    )
    pairs = left.join(right.hint("shuffle_hash"), "bucket")
    return pairs.filter(
        (F.col("a") < F.col("b")) & _may_be_similar(threshold, "{name}_{end}")
    ).select("a", "b")


def _hot_bucket_pairs(
    hot_rows: DataFrame, grams: DataFrame, threshold: float
) -> DataFrame:
    prefix_grams = _rarest_trigrams(
        materialize(grams.join(hot_rows, "spelling", "left_semi")), threshold
    )
    name_struct = F.struct("spelling", "size", "low", "high").alias("name")
    sub_buckets = materialize(
        hot_rows.join(prefix_grams, "spelling").select("bucket", "gram", name_struct)
    )
    pairs = member_pairs(sub_buckets, ["bucket", "gram"], "name", HOT_BUCKET_SIZE)
    return pairs.filter(_may_be_similar(threshold, "{end}.{name}")).selectExpr(
        "a.spelling AS a", "b.spelling AS b"
    )


def _similar_candidates(grams: DataFrame, threshold: float, crowd: int) -> DataFrame:
    """Generate candidate pairs of spellings that share a MinHash LSH bucket and pass the bitmap filter.

    Random collisions grow quadratically with the number of names, so they are filtered inside the join and
    never materialized. Dissimilar names with a long common substring form hot buckets, which are split
    further by rare trigrams. Neither step drops a similar pair, regardless of which buckets are treated as hot.
    """
    num_partitions = estimate_partition_count(grams, grams.count() * BANDS_PER_BATCH)
    stride = max(1, crowd // HOT_BUCKET_SAMPLES)
    sample = grams.filter(F.xxhash64("spelling") % stride == 0)
    candidate_dfs = []
    for first_band in range(0, BANDS, BANDS_PER_BATCH):
        compute_band_keys = partial(
            _band_keys, bands=slice(first_band, first_band + BANDS_PER_BATCH)
        )
        keys = F.arrow_udf(
            lambda hashed_sets: compute_band_keys(hashed_sets), "array<bigint>"
        )("grams")
        bucket = F.explode_outer(keys).alias("bucket")
        buckets = grams.select(
            bucket, "spelling", F.size("grams").alias("size"), "low", "high"
        )
        hot_buckets = large_groups(sample.select(bucket), ["bucket"], crowd // stride)
        pairs = _bucket_pairs(
            broadcast_or_salted_join(buckets, hot_buckets, "bucket", "left_anti"),
            threshold,
            num_partitions,
        )
        if not hot_buckets.isEmpty():
            hot_rows = materialize(
                broadcast_or_salted_join(buckets, hot_buckets, "bucket", "left_semi")
            )
            pairs = pairs.unionByName(_hot_bucket_pairs(hot_rows, grams, threshold))
        candidate_dfs.append(settled(pairs.distinct()))
    return reduce(DataFrame.unionByName, candidate_dfs).distinct()


def similar_names(
    entity: DataFrame, threshold: float = 0.6, crowd: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Find same-type entity pairs whose trigram sets have a Jaccard similarity of at least ``threshold``.

    Similarity scores are exact, but the LSH search may miss some pairs: under 1% at the default threshold.
    """
    spellings, members = _distinct_spellings(entity, min_length=3)
    # Include the entity type in the hash so that names of different types share no trigrams.
    gram_hashes = F.transform(
        trigrams("entity_name"), lambda gram: F.xxhash64("entity_type_id", gram)
    )
    grams = materialize(
        ensure_parallelism(spellings)
        .select("spelling", gram_hashes.alias("grams"))
        .withColumn("bitmap", F.arrow_udf(_bitmaps, "array<bigint>")("grams"))
        .selectExpr("spelling", "grams", "bitmap[0] AS low", "bitmap[1] AS high")
    )
    union_size = F.size(F.array_union("grams_a", "grams_b"))
    similar_pairs = (
        _similar_candidates(grams, threshold, crowd)
        .join(grams.selectExpr("spelling AS a", "grams AS grams_a"), "a")
        .join(grams.selectExpr("spelling AS b", "grams AS grams_b"), "b")
        .select(
            "a",
            "b",
            ((F.size("grams_a") + F.size("grams_b") - union_size) / union_size).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= threshold)
    )
    members = materialize(members.select("spelling", "entity_id"))
    fuzzy_matches = (
        similar_pairs.join(members.toDF("a", "one"), "a")
        .join(members.toDF("b", "other"), "b")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "similarity")
    )
    exact_matches = member_pairs(members, ["spelling"], "entity_id").select(
        "a", "b", F.lit(1.0).alias("similarity")
    )
    return fuzzy_matches.unionByName(exact_matches).toDF(
        "entity_a", "entity_b", "similarity"
    )
