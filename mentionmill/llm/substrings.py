"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted by the same small offset to
both fall in the set (Burkhardt and Kärkkäinen, 2003). Short n-grams (*anchors*) are hashed only at those
positions, yet two identical windows always share an anchor at the same offset. Duplicate anchors are then
expanded to the full windows that contain them, and only those candidates are compared, using 96-bit hashes.

There is no pairwise document comparison. Each task also sends a hash to its reducer only once per slice of
texts, so even a passage shared by a third of the corpus does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from mentionmill.llm.batches import (
    IS_SPACE,
    as_bytes,
    lengths_to_offsets,
    limit_batch_bytes,
    splitmix64,
    positions_in_runs,
    text_slices,
)
from mentionmill.llm.corpus import pack_documents, document_key, unpack_documents
from mentionmill.operators.partitioning import ensure_parallelism
from mentionmill.sources.scratch import settled

WINDOW_WORDS = 13
# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_SPAN_TYPE = pa.struct(dict(first_word=pa.int32(), end_word=pa.int32()))
_REMOVAL_RESULT_TYPE = pa.struct(
    dict(
        n_words=pa.int64(),
        n_removed=pa.int64(),
        removed=pa.list_(_SPAN_TYPE),
        new_text=pa.binary(),
    )
)


def anchor_layout(window: int) -> tuple[int, int]:
    """Return (period, anchor length) for the sparsest cover whose anchors are at least half a window long."""
    period = max(period for period in DIFFERENCE_COVERS if 2 * (period - 1) <= window)
    return period, window - period + 1


class _HashedWords:
    """Flat per-word arrays for a batch of documents: hash, row index, position and remaining word count."""

    def __init__(self, texts: pa.Array):
        hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in as_bytes(texts)
        ]
        self.counts = np.fromiter(map(len, hashes), np.int64)
        self.hashes = np.concatenate(hashes)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.positions = positions_in_runs(self.counts)
        self.remaining = self.counts[self.rows] - self.positions

    def run_hashes(self, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words at each start index."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset, multiplier in enumerate(
            splitmix64(np.arange(length) + seed * length) | 1
        ):
            hashes += self.hashes[offset:][starts] * multiplier
        return hashes.view(np.int64)


def _iter_hashed_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _HashedWords]]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice], _HashedWords(batch["text"][row_slice])


def _differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def _hash_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    period, anchor_length = anchor_layout(window)
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    for documents, words in _iter_hashed_slices(batches):
        starts = np.flatnonzero(
            in_cover[words.positions % period] & (words.remaining >= anchor_length)
        )
        hashes = words.run_hashes(starts, anchor_length, seed=0)
        order = np.argsort(hashes, kind="stable")
        seen_before, has_duplicate = np.empty((2, len(starts)), bool)
        seen_before[order] = ~_differs_from_previous(hashes[order])
        has_duplicate[order] = seen_before[order] | np.roll(seen_before[order], -1)
        doc_ids = documents["doc_id"].to_numpy()[words.rows[starts]]
        positions = words.positions[starts]
        # To avoid skew, only the first occurrence in a slice is keyed by its hash. The rest are known
        # duplicates and can go to any reducer.
        shuffle_keys = np.where(
            seen_before,
            splitmix64(splitmix64(doc_ids) + positions.astype(np.uint64)).view(
                np.int64
            ),
            hashes,
        )
        yield pa.record_batch(
            {
                "anchor": shuffle_keys,
                "position": positions,
                "recurs": has_duplicate,
                "doc_id": doc_ids,
            }
        )


def _recurring_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return the positions of ``anchors`` that occur more than once in the corpus, for each document that has any."""
    anchors = texts.select("doc_id", "text").mapInArrow(
        partial(_hash_anchors, window=window),
        "anchor bigint, position int, recurs boolean, doc_id bigint",
    )
    anchor_counts = anchors.withColumn(
        "slices", F.count("*").over(Window.partitionBy("anchor"))
    )
    duplicate_anchors = anchor_counts.where("recurs OR slices > 1")
    return settled(
        duplicate_anchors.groupBy("doc_id").agg(
            F.collect_list("position").alias("anchors")
        )
    )


def _candidate_window_starts(
    anchors: pa.ListArray, words: _HashedWords, window: int
) -> np.ndarray:
    """Return the start indices of all windows that contain one of their document's anchors."""
    rows = np.repeat(np.arange(len(anchors)), anchors.value_lengths().to_numpy())
    positions = anchors.flatten().to_numpy()
    is_start = np.zeros(len(words.hashes), bool)
    for offset in range(anchor_layout(window)[0]):
        in_bounds = (positions >= offset) & (
            positions - offset + window <= words.counts[rows]
        )
        is_start[
            lengths_to_offsets(words.counts)[rows[in_bounds]]
            + positions[in_bounds]
            - offset
        ] = True
    return np.flatnonzero(is_start)


def _window_rows(
    documents: pa.RecordBatch,
    words: _HashedWords,
    starts: np.ndarray,
    hash_high: np.ndarray,
    hash_low: np.ndarray,
    preceded: bool,
) -> pa.RecordBatch:
    """Group window starts into one row per document and hash. Each group must be contiguous in the input."""
    group_offsets = np.flatnonzero(
        _differs_from_previous(hash_high, hash_low, words.rows[starts])
    )
    rows = words.rows[starts[group_offsets]]
    columns = {
        "high": hash_high[group_offsets],
        "low": hash_low[group_offsets],
        "starts": pa.ListArray.from_arrays(
            np.append(group_offsets, len(starts)), words.positions[starts]
        ),
        "preceded": np.full(len(group_offsets), preceded),
        "doc_id": documents["doc_id"].take(rows),
        "text_hash": documents["text_hash"].take(rows),
    }
    # Sorting by document greatly improves shuffle compression.
    return pa.record_batch(columns).take(np.argsort(rows, kind="stable"))


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate windows grouped by document and hash.

    Windows that also occur in an earlier document of the same slice are collapsed into one row per document.
    """
    for documents, words in _iter_hashed_slices(batches):
        starts = _candidate_window_starts(documents["anchors"], words, window)
        hash_high = words.run_hashes(starts, window, 1)
        hash_low = (words.run_hashes(starts, window, 2) >> 32).astype(np.int32)
        doc_ids = documents["doc_id"].to_numpy()[words.rows[starts]]
        order = np.lexsort((doc_ids, hash_low, hash_high))
        is_first = _differs_from_previous(hash_high[order], hash_low[order])
        preceded = np.empty(len(starts), bool)
        preceded[order] = (
            doc_ids[order] > doc_ids[order[is_first]][np.cumsum(is_first) - 1]
        )
        unresolved = order[~preceded[order]]
        shuffle_keys = splitmix64(doc_ids[preceded]).view(np.int64)
        yield _window_rows(
            documents,
            words,
            starts[unresolved],
            hash_high[unresolved],
            hash_low[unresolved],
            preceded=False,
        )
        yield _window_rows(
            documents,
            words,
            starts[preceded],
            shuffle_keys,
            shuffle_keys.astype(np.int32),
            preceded=True,
        )


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return, per document ``key``, the ``starts`` of windows that also occur in a document with a lower ID."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    limit_batch_bytes(documents.sparkSession)
    texts = (
        documents.select(document_key().alias("key"), F.col("text").cast("string"))
        .select("key.*", "text")
        .dropna()
    )
    candidate_docs = texts.join(
        _recurring_anchors(ensure_parallelism(texts), window), "doc_id"
    )
    windows = candidate_docs.mapInArrow(
        partial(_hash_windows, window=window),
        "high bigint, low int, starts array<int>, preceded boolean, doc_id bigint, text_hash bigint",
    )
    duplicate_windows = (
        windows.withColumn(
            "earliest", F.min("doc_id").over(Window.partitionBy("high", "low"))
        )
        .where("preceded OR earliest < doc_id")
        .select("doc_id", "text_hash", F.explode("starts").alias("start"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
    )
    return settled(
        duplicate_windows.select(F.struct("doc_id", "text_hash").alias("key"), "starts")
    )


def _remove_windows(text: bytes, starts: np.ndarray, window: int) -> dict:
    if not len(starts):
        return {
            "n_words": len(text.split()),
            "n_removed": 0,
            "removed": [],
            "new_text": None,
        }
    is_word = ~IS_SPACE[np.frombuffer(text, np.uint8)]
    offsets = np.append(
        np.flatnonzero(is_word & _differs_from_previous(is_word)), len(text)
    )
    is_span_start = np.diff(starts, prepend=-window - 1) > window
    span_starts = starts[is_span_start].tolist()
    span_ends = (starts[np.roll(is_span_start, -1)] + window).tolist()
    new_text = b"".join(
        text[start:end]
        for start, end in zip(
            [0, *offsets[span_ends]], [*offsets[span_starts], len(text)]
        )
    )
    return {
        "n_words": len(offsets) - 1,
        "n_removed": sum(span_ends) - sum(span_starts),
        "removed": list(zip(span_starts, span_ends)),
        "new_text": (
            new_text.rstrip() if span_ends[-1] == len(offsets) - 1 else new_text
        ),
    }


def compute_substring_removals(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Returns each input row as a ``document`` struct, with ``n_words``, ``n_removed``, the ``removed`` word
    ranges (zero-based, end-exclusive) and ``new_text``, which is null if nothing was removed. Words are
    compared without normalisation, against the original input rather than the deduplicated text. Whitespace
    and invalid UTF-8 bytes in the remaining text are preserved.

    Texts that are null, empty or shorter than the window are unchanged. Rows with the same ID are not
    deduplicated against each other, so duplicate rows get the same result. Rows with a null ID are excluded
    from matching. Empty input produces empty output.
    """

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_windows_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        starts_by_text = np.split(
            starts.flatten().to_numpy(),
            np.cumsum(starts.value_lengths().fill_null(0))[:-1],
        )
        slices = (
            zip(as_bytes(texts[row_slice]), starts_by_text[row_slice])
            for row_slice in text_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.array(
                    [_remove_windows(*row, window) for row in rows],
                    _REMOVAL_RESULT_TYPE,
                )
                for rows in slices
            ]
        )

    joined_df = pack_documents(documents, key=document_key()).join(
        repeated_windows(documents, window), "key", "left"
    )
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    removals = remove_windows_udf.asNondeterministic()(
        F.col("document.text").cast("string"), "starts"
    )
    removals_df = joined_df.select("document", removals.alias("cut")).select(
        "document", "cut.*"
    )
    # The UDF returns bytes because Arrow rejects strings with invalid UTF-8, while Spark accepts them.
    return removals_df.withColumn("new_text", F.col("new_text").cast("string"))


def remove_duplicate_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate texts with ``compute_substring_removals``, dropping rows whose words are all removed."""
    removals_df = compute_substring_removals(documents, window)
    return unpack_documents(
        removals_df.where("n_removed = 0 OR n_removed < n_words"), F.col("new_text")
    )
