"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints close in Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mentionmill.analytics.components import with_root
from mentionmill.llm.batches import as_bytes, map_texts
from mentionmill.llm.corpus import pack_documents, document_key, unpack_documents
from mentionmill.llm.hamming import BITS, find_hamming_pairs
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    ensure_parallelism,
)
from mentionmill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Maximum number of hashes that can be summed without overflowing a 16-bit counter.
HASHES_PER_COUNT = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, counting duplicates, after
    ASCII lowercasing. Text shorter than ``shingle_words`` forms a single shingle; null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in as_bytes(texts)],
            pa.int64(),
        )

    return map_texts(text, lambda: compute_fingerprints, "bigint")


def near_duplicate_groups(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``component_size`` and ``keeper``.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the component, and ``keeper`` is that canonical document's key.
    Fingerprints are deduplicated before the search, so exact duplicates never generate pairs.

    Null and blank texts have fingerprint 0 and are linked normally. Duplicate rows are preserved. Null ids
    sort last, so ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    """
    texts_df = ensure_parallelism(documents.select("doc_id", "text"))
    fingerprints_df = materialize(
        texts_df.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    members_df = materialize(
        with_root(
            fingerprints_df,
            "fingerprint",
            find_hamming_pairs(fingerprints_df, max_distance),
        )
    )
    groups_df = members_df.groupBy("root").agg(
        F.expr("min_by(key, (key.doc_id IS NULL, key)) AS keeper"),
        F.count("*").alias("size"),
    )
    return broadcast_or_salted_join(
        members_df, materialize(groups_df.filter("size > 1")), "root", "left"
    ).selectExpr(
        "key.doc_id",
        "fingerprint",
        "ifnull(keeper, key).doc_id AS component_id",
        "ifnull(size, 1) AS component_size",
        "ifnull(keeper, key) AS keeper",
    )


def drop_near_duplicates(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, keeping the smallest id and all columns."""
    groups_df = near_duplicate_groups(documents, max_distance, shingle_words)
    canonical_keys_df = groups_df.filter("doc_id <=> component_id").select(
        F.col("keeper").alias("key")
    )
    return unpack_documents(
        pack_documents(documents, key=document_key())
        .join(canonical_keys_df, "key", "left_semi")
        .dropDuplicates(["key"])
    )
