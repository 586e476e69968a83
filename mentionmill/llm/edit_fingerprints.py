"""Fingerprints that embed edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans a text, emitting the current character at each step and advancing based on a random bit.
The bit depends only on the step and the character, and is shared by all texts. An insertion or deletion
misaligns two walks, but they soon realign by chance and then stay aligned, so a few edits change few positions.

A fingerprint samples positions from several such walks. Texts that match on a full band of samples become
candidate pairs, which are verified by computing their edit distance (Zhang and Zhang, "EmbedJoin", 2017).

After hundreds of edits two walks rarely realign, regardless of text length. Near-duplicate detection therefore
also uses MinHash bands over character n-grams. An edit changes only the n-grams that overlap it, so the
probability of sharing such a band depends on the fraction of edited characters rather than their count.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.analytics.components import find_verified_edges, with_root
from mentionmill.functions.arrays import matrix_to_list_array
from mentionmill.llm.batches import (
    lengths_to_offsets,
    code_points,
    from_byte_buffers,
    limit_batch_bytes,
    time_major_layout,
    map_texts,
    splitmix64,
    positions_in_runs,
    text_slices,
    valid_text,
)
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    ensure_parallelism,
    assign_surrogate_keys,
)
from mentionmill.sources.scratch import materialize, settled

WALKS = 4
SAMPLES_PER_WALK = 32
SAMPLES = WALKS * SAMPLES_PER_WALK
BAND_SAMPLES = 8
MAX_EDITS = 32
# Maximum edit distance between near-duplicates, as a fraction of the longer text's length.
EDIT_SHARE = 0.05
# A MinHash band combines one n-gram from all but one segment of a text. The omitted segment rotates across bands.
GRAM_LENGTH, PARTS = 8, 4
# Target false negative rate for pairs at the edit limit with evenly spaced edits. Sets the number of MinHash bands.
MISS_RATE_AT_LIMIT = 0.005
# N-grams are hashed once per band, which is fastest when they fit in the CPU cache.
GRAM_SLICE_BYTES = 128 * 1024
# Random bits come from one circular tape, indexed by the step plus an offset per walk and character.
TAPE_LENGTH = 2**16
# A sample position jumps about ln(n) times as a walk grows to n steps.
SAMPLE_MOVES = 64
# Approximate number of diagonals per verification batch, and the edit limit above which a pair is verified individually.
HELD_DIAGONALS, LARGE_LIMIT = 2**15, 2000
# Maximum number of characters compared at once when extending a match along a diagonal.
MAX_STRIDE = 256

# Two texts and the maximum edit distance allowed between them.
_Pair = tuple[str, str, int]


def _dwell_steps() -> np.ndarray:
    """Return the number of steps until a walk advances, for each starting position on the tape."""
    advance_positions = np.flatnonzero(
        np.tile(splitmix64(np.arange(TAPE_LENGTH)) >> 63, 2)
    )
    positions = np.arange(TAPE_LENGTH)
    return (
        advance_positions[np.searchsorted(advance_positions, positions)] - positions + 1
    ).astype(np.uint16)


def sample_steps() -> np.ndarray:
    """Return the ascending sequence of steps that each sample jumps to as walks get longer.

    Uses jump consistent hashing (Lamping and Veach, 2014): the last step that falls within a walk is uniformly
    distributed over that walk, and is usually the same for walks of similar length.
    """
    draws = (
        splitmix64(TAPE_LENGTH + np.arange(SAMPLE_MOVES * SAMPLES)) + 1.0
    ) / 2.0**64
    steps = [np.zeros(SAMPLES)]
    for draw in draws.reshape(SAMPLE_MOVES, SAMPLES):
        steps.append(np.minimum(np.floor((steps[-1] + 1) / draw), 2.0**60))
    return np.column_stack(steps).astype(np.int64).reshape(WALKS, SAMPLES_PER_WALK, -1)


class _Embedding:
    """Random-walk embedding whose random state is identical across tasks and runs."""

    def __init__(self):
        self.stays = _dwell_steps()
        self.sample_steps = sample_steps()

    def walk(self, codepoints: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of steps each walk spends on each character, with shape (characters, walks)."""
        alphabet = np.arange(WALKS * (int(codepoints.max(initial=0)) + 1))
        tape_offsets = (splitmix64(-1 - alphabet) >> 48).astype(np.uint16)
        positions, step_offsets = time_major_layout(lengths)
        cells = np.empty((len(codepoints), WALKS), np.uint16)
        # View each character's cells as one packed value to copy all walks in a single operation.
        packed_dtype = f"V{cells.itemsize * WALKS}"
        cells.view(packed_dtype).ravel()[positions] = tape_offsets.view(packed_dtype)[
            codepoints
        ]
        step_counts = np.zeros((len(lengths), WALKS), np.uint16)
        for start, end in pairwise(step_offsets):
            active_cells = cells[start:end]
            active_counts = step_counts[: end - start]
            active_counts += self.stays.take(
                active_cells + active_counts, out=active_cells, mode="clip"
            )
        return cells.take(positions, axis=0)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        codepoints, lengths = code_points(texts)
        dwell_steps = self.walk(codepoints, lengths)
        text_offsets = lengths_to_offsets(lengths)
        non_empty = np.flatnonzero(lengths)
        samples = np.zeros((len(texts), WALKS, SAMPLES_PER_WALK), np.uint8)
        for walk, candidate_steps in enumerate(self.sample_steps):
            arrival_steps = lengths_to_offsets(dwell_steps[:, walk])
            starts, ends = (
                arrival_steps[text_offsets[non_empty]],
                arrival_steps[text_offsets[non_empty + 1]],
            )
            steps = np.column_stack(
                [
                    jumps[np.searchsorted(jumps, ends - starts) - 1]
                    for jumps in candidate_steps
                ]
            )
            sampled_chars = codepoints[
                np.searchsorted(arrival_steps, starts[:, None] + steps, side="right")
                - 1
            ]
            sample_ids = walk * SAMPLES_PER_WALK + np.arange(SAMPLES_PER_WALK)
            samples[non_empty, walk] = (
                splitmix64(splitmix64(steps * SAMPLES + sample_ids) + sampled_chars)
                >> 56
            )
        return from_byte_buffers(
            samples.ravel(), SAMPLES * np.arange(len(texts) + 1), pa.binary()
        )


def fingerprints(*texts: Column | str) -> Column:
    """Return an array of each text's ``fingerprint``, computed in one pass over the distinct texts of each batch."""
    limit_batch_bytes(SparkSession.active())
    embedding = _Embedding()

    @F.arrow_udf("array<binary>")
    def compute_fingerprints(text_lists: pa.Array) -> pa.Array:
        encoded = text_lists.flatten().fill_null("").dictionary_encode()
        fingerprint_chunks = [
            embedding.fingerprints(encoded.dictionary[chunk])
            for chunk in text_slices(encoded.dictionary)
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(text_lists.value_lengths()),
            pa.concat_arrays(fingerprint_chunks).take(encoded.indices),
        )

    return compute_fingerprints(F.array(*map(valid_text, texts)))


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of the full text, one byte per sample. Null is treated as empty and yields zeros."""
    return fingerprints(text)[0]


def _count_equal_bands(
    left: Column | str, right: Column | str, band_samples: int
) -> Column:
    starts = F.sequence(
        F.lit(1), F.lit(SAMPLES - band_samples + 1), F.lit(band_samples)
    )
    return F.size(
        F.filter(
            starts,
            lambda pos: F.substring(left, pos, band_samples)
            == F.substring(right, pos, band_samples),
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples: 1 for identical texts, about 0.1 or less for unrelated ones."""
    return _count_equal_bands(left, right, 1) / SAMPLES


def has_matching_band(
    left: Column | str, right: Column | str, band_samples: int = BAND_SAMPLES
) -> Column:
    """Return whether two fingerprints match on a full band, which makes their texts a candidate pair."""
    return _count_equal_bands(left, right, band_samples) > 0


def _find_match_end(left: str, right: str, start: int, shift: int) -> int:
    """Return the first index from ``start`` at which ``left`` stops matching ``right`` offset by ``shift``."""
    end = min(len(left), len(right) - shift)
    stride = 1
    while start < end and stride:
        stop = min(start + stride, end)
        if left[start:stop] == right[start + shift : stop + shift]:
            start, stride = stop, 2 * stride
        else:
            stride //= 2
    return start


def _edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Compute bounded edit distance with Ukkonen's algorithm, tracking each diagonal's furthest position per edit."""
    target_shift = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous = furthest
        remaining_edits = max_edits - edits
        furthest = {}
        for shift in range(
            max(-edits, -len(left), target_shift - remaining_edits),
            min(edits, len(right), target_shift + remaining_edits) + 1,
        ):
            start = max(
                previous.get(shift, -2) + 1,
                previous.get(shift + 1, -2) + 1,
                previous.get(shift - 1, -1),
            )
            furthest[shift] = _find_match_end(
                left, right, min(start, len(left), len(right) - shift), shift
            )
        if furthest.get(target_shift) == len(left):
            return edits
    return None


def edit_distance(
    left: Column | str, right: Column | str, max_edits: int = MAX_EDITS
) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits`` or either text is null.

    Unlike Spark's ``levenshtein``, this runs in roughly linear time on long texts.
    """

    @F.arrow_udf("int")
    def compute_distances(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = (
            pair
            for chunk in text_slices(left_texts)
            for pair in zip(
                left_texts[chunk].to_pylist(), right_texts[chunk].to_pylist()
            )
        )
        return pa.array(
            [
                None if None in pair else _edit_distance(*pair, max_edits)
                for pair in pairs
            ],
            pa.int32(),
        )

    return compute_distances(left, right)


def compare_versions(
    df: DataFrame,
    version_cols: Sequence[str],
    verify_cols: Collection[str] = (),
    max_edits: int = MAX_EDITS,
    band_samples: int = BAND_SAMPLES,
) -> DataFrame:
    """Compare each row's ``text`` with the text columns in ``version_cols``, such as earlier crawls of a page.

    Adds ``fingerprint`` for the text, plus ``<version>_fingerprint`` and ``<version>_likeness`` for each version.
    Versions in ``verify_cols`` also get ``<version>_edits``: the edit distance if the two texts share a band and
    are at most ``max_edits`` apart, otherwise null. Existing columns with these names are overwritten.

    Null texts are treated as empty. Rows are processed independently, so there is no shuffle and duplicates are kept.
    """
    fingerprint_array = fingerprints("text", *version_cols)
    fingerprint_cols = [
        "fingerprint",
        *(f"{version}_fingerprint" for version in version_cols),
    ]
    fingerprinted_df = df.withColumns(
        {name: fingerprint_array[i] for i, name in enumerate(fingerprint_cols)}
    )
    metric_cols = {}
    for version, fingerprint_col in zip(version_cols, fingerprint_cols[1:]):
        metric_cols[f"{version}_likeness"] = fingerprint_similarity(
            "fingerprint", fingerprint_col
        )
        if version in verify_cols:
            is_candidate = has_matching_band(
                "fingerprint", fingerprint_col, band_samples
            )
            pair = (
                F.when(is_candidate, F.coalesce(valid_text(text), F.lit("")))
                for text in ("text", version)
            )
            metric_cols[f"{version}_edits"] = edit_distance(*pair, max_edits)
    return fingerprinted_df.withColumns(metric_cols)


def _hash_ngrams(codepoints: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash per n-gram. Texts are padded at both ends, so each has ``length + GRAM_LENGTH - 1`` n-grams."""
    padded = np.insert(
        codepoints.astype(np.uint64) + 1,
        np.repeat(lengths_to_offsets(lengths), GRAM_LENGTH - 1),
        0,
    )
    hashes = np.zeros(len(padded) - GRAM_LENGTH + 1, np.uint64)
    for offset in range(GRAM_LENGTH):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes >> 32


def _occurrence_ranks(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each element within its run of equal values."""
    positions = np.arange(len(sorted_values), dtype=np.uint64)
    return positions - np.maximum.accumulate(
        positions * np.append(False, sorted_values[1:] != sorted_values[:-1])
    )


def _gram_band_count(edit_share: float) -> int:
    if not 0 < edit_share <= 0.1:
        raise ValueError(
            "The share of edited characters must be above 0 and at most 0.1"
        )
    changed_fraction = GRAM_LENGTH * edit_share
    match_probability = ((1 - changed_fraction) / (1 + changed_fraction)) ** (PARTS - 1)
    return int(np.ceil(np.log(MISS_RATE_AT_LIMIT) / np.log1p(-match_probability)))


def _minhash_bands(texts: pa.Array, count: int) -> pa.Array:
    """Compute ``count`` MinHash bands per text from the minimum n-gram hash of each segment (Broder, 1997).

    Every occurrence of an n-gram counts. A band spans the text, so a common boilerplate line cannot determine it alone.
    """
    codepoints, lengths = code_points(texts)
    segment_sizes = np.diff(
        (lengths[:, None] + GRAM_LENGTH - 1) * np.arange(PARTS + 1) // PARTS
    ).ravel()
    segment_ids = np.repeat(
        np.arange(len(segment_sizes), dtype=np.uint64), segment_sizes
    )
    sorted_keys = np.sort(segment_ids << 32 | _hash_ngrams(codepoints, lengths))
    occurrence_ids = _occurrence_ranks(sorted_keys) * PARTS + segment_ids % PARTS
    hashes = splitmix64(occurrence_ids << 32 | sorted_keys & 0xFFFFFFFF).astype(
        np.uint32
    )
    starts = lengths_to_offsets(segment_sizes)[:-1]
    multipliers = splitmix64(np.arange(count)).astype(np.uint32) | 1
    min_hashes = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    samples = splitmix64(min_hashes + (np.arange(count) << 32)).reshape(
        len(texts), PARTS, count
    )
    is_used = np.arange(PARTS)[:, None] != np.arange(count) % PARTS
    return matrix_to_list_array((samples * is_used).sum(axis=1).view(np.int64))


def _count_missing_ngrams(left: np.ndarray, right: np.ndarray) -> int:
    """Count the longer text's n-grams missing from the other. Each edit accounts for at most ``GRAM_LENGTH``."""
    sorted_hashes = (
        np.sort(_hash_ngrams(codepoints, np.array([len(codepoints)])))
        for codepoints in (left, right)
    )
    ngram_keys = [hashes << 32 | _occurrence_ranks(hashes) for hashes in sorted_hashes]
    return max(map(len, ngram_keys)) - len(
        np.intersect1d(*ngram_keys, assume_unique=True)
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _extend_matches(
    positions: np.ndarray,
    shifts: np.ndarray,
    codepoints: np.ndarray,
    lookahead: np.ndarray,
) -> None:
    """Advance each position in place while its character equals the one at ``position + shift``."""
    active = np.flatnonzero(
        codepoints.take(positions) == codepoints.take(positions + shifts, mode="clip")
    )
    stride = 4
    while len(active):
        starts = positions[active]
        is_mismatch = (
            lookahead[starts, 1 : stride + 1]
            != lookahead[starts + shifts[active], 1 : stride + 1]
        )
        first_mismatch = is_mismatch.argmax(axis=1)
        all_match = (first_mismatch == 0) & ~is_mismatch[:, 0]
        positions[active] = starts + np.where(all_match, stride, first_mismatch + 1)
        active = active[all_match]
        stride = min(16 * stride, MAX_STRIDE)


def _batch_within_edit_limit(pairs: Sequence[_Pair]) -> np.ndarray:
    """Check whether each pair's edit distance is within its limit. The length difference must not exceed the limit.

    Vectorized over all diagonals of all pairs. Texts are concatenated, each ending in a sentinel that never matches.
    """
    texts = [text for pair in pairs for text in sorted(pair[:2], key=len)]
    limits = np.array([p[2] for p in pairs])
    text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    codepoints = _to_code_points(" ".join([*texts, " " * MAX_STRIDE])).copy()
    left_starts = text_offsets[:-1:2]
    right_starts = text_offsets[1::2]
    left_ends = text_offsets[1::2] - 1
    right_ends = text_offsets[2::2] - 1
    codepoints[left_ends], codepoints[right_ends] = -1, -2
    lookahead = sliding_window_view(codepoints, MAX_STRIDE + 1)
    centre = int(limits.max()) + 1
    target_diagonals = (right_ends - right_starts) - (left_ends - left_starts)
    # Diagonals past the end of a short text must not compare its sentinel with itself.
    shifts = np.maximum(
        (right_starts - left_starts)[:, None] + np.arange(-centre, centre + 1), 1
    )
    max_positions = np.minimum(left_ends[:, None], right_ends[:, None] - shifts)
    furthest = np.repeat(left_starts[:, None] - 1, 2 * centre + 1, axis=1)
    within_limit = np.zeros(len(pairs), bool)
    pending = np.arange(len(pairs))
    for edits in range(centre):
        targets = target_diagonals[pending]
        remaining_edits = limits[pending] - edits
        low = centre + max(-edits, (targets - remaining_edits).min())
        high = centre + min(edits, (targets + remaining_edits).max()) + 1
        previous = furthest[pending, low - 1 : high + 1]
        positions = np.maximum(
            np.maximum(previous[:, 1:-1], previous[:, 2:]) + 1, previous[:, :-2]
        )
        positions = np.minimum(positions, max_positions[pending, low:high]).ravel()
        _extend_matches(
            positions, shifts[pending, low:high].ravel(), codepoints, lookahead
        )
        furthest[pending, low:high] = positions.reshape(len(pending), -1)
        within_limit[pending] = reached_end = (
            furthest[pending, centre + targets] == left_ends[pending]
        )
        pending = pending[~reached_end & (remaining_edits > 0)]
        if not len(pending):
            break
    return within_limit


def _is_within_edit_limit(left: str, right: str, limit: int) -> bool:
    """Check whether the edit distance is within ``limit``, using an n-gram prefilter that pays off for large limits."""
    if (
        abs(len(left) - len(right)) > limit
        or _count_missing_ngrams(_to_code_points(left), _to_code_points(right))
        > GRAM_LENGTH * limit
    ):
        return False
    return bool(_batch_within_edit_limit([(left, right, limit)])[0])


def _are_within_edit_limit(pairs: Sequence[_Pair]) -> np.ndarray:
    """Evaluate ``_is_within_edit_limit`` for many pairs, vectorizing over batches with similar limits."""
    within_limit = np.zeros(len(pairs), bool)
    pending = []
    for i, (left, right, limit) in enumerate(pairs):
        if limit > LARGE_LIMIT:
            within_limit[i] = _is_within_edit_limit(left, right, limit)
        elif abs(len(left) - len(right)) <= limit:
            pending.append((limit, i))
    for limit_bits, group in groupby(
        sorted(pending), lambda entry: entry[0].bit_length()
    ):
        indices, batch_size = [i for _, i in group], HELD_DIAGONALS >> limit_bits
        for batch_indices in (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        ):
            within_limit[batch_indices] = _batch_within_edit_limit(
                [pairs[i] for i in batch_indices]
            )
    return within_limit


def _shared_bands(nodes: DataFrame, band_samples: int) -> DataFrame:
    """Return a (``node``, ``bucket``) row for each band that a node shares with another node."""
    starts = range(1, SAMPLES - band_samples + 2, band_samples)
    bands = F.array(
        *(
            F.xxhash64(F.lit(start), F.substring("fingerprint", start, band_samples))
            for start in starts
        )
    )
    members_df = nodes.select(
        "node", F.explode(F.concat(bands, "gram_bands")).alias("bucket")
    )
    shared_buckets_df = (
        members_df.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return materialize(
        broadcast_or_salted_join(
            members_df, settled(shared_buckets_df), "bucket", "left_semi"
        )
    )


def _filter_by_edit_distance(
    pairs: DataFrame, texts: DataFrame, share: float, max_edits: int, band_samples: int
) -> DataFrame:
    """Keep the (a, b) node pairs within the edit limit. Texts are joined only to pairs that pass the length filter."""

    def join_node_columns(df: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            renamed = (f"{column} AS {column}_{side}" for column in columns)
            df = broadcast_or_salted_join(
                df, texts.selectExpr(f"node AS {side}", *renamed), side
            )
        return df

    @F.arrow_udf("boolean")
    def check_edit_limits(
        left_texts: pa.Array, right_texts: pa.Array, limits: pa.Array
    ) -> pa.Array:
        slices = (
            (column[chunk].to_pylist() for column in (left_texts, right_texts, limits))
            for chunk in text_slices(left_texts)
        )
        return pa.array(
            np.concatenate(
                [_are_within_edit_limit(list(zip(*columns))) for columns in slices]
            )
        )

    relative_limit = F.floor(F.greatest("length_a", "length_b") * share)
    max_limit = F.greatest(relative_limit, F.lit(max_edits))
    limit = F.when(
        has_matching_band("fingerprint_a", "fingerprint_b", band_samples), max_limit
    ).otherwise(relative_limit)
    candidates_df = join_node_columns(ensure_parallelism(pairs), "length").filter(
        F.abs(F.col("length_a") - F.col("length_b")) <= max_limit
    )
    return join_node_columns(candidates_df, "text", "fingerprint").filter(
        check_edit_limits("text_a", "text_b", limit)
    )


def cluster_near_duplicates(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    band_samples: int = BAND_SAMPLES,
    edit_share: float = EDIT_SHARE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``class_id``, the smallest id in its connected component.

    Two texts are linked if they share a band and their edit distance is at most ``edit_share`` of the longer
    text's length. Nearly all such pairs share a band, at any length; a larger ``edit_share`` needs more bands.
    Short texts may be up to ``max_edits`` apart if their fingerprints share a band. Every edge is verified, and
    identical texts are always linked. Texts in the same bucket are compared only until they are connected.

    Null texts are treated as empty, duplicate rows are kept, and null ids are ignored when choosing a ``class_id``.
    Empty input yields empty output.
    """
    compute_bands = partial(_minhash_bands, count=_gram_band_count(edit_share))
    gram_bands = map_texts(
        "text", lambda: compute_bands, "array<bigint>", GRAM_SLICE_BYTES
    ).alias("gram_bands")
    texts = ensure_parallelism(
        documents.select(
            "doc_id", F.coalesce(valid_text("text"), F.lit("")).alias("text")
        )
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    fingerprints_df = materialize(
        texts.select(
            "doc_id", "digest", fingerprint("text").alias("fingerprint"), gram_bands
        )
    )
    distinct_df = fingerprints_df.groupBy("digest", "fingerprint", "gram_bands").agg(
        F.min("doc_id").alias("first_id")
    )
    nodes_df = settled(
        assign_surrogate_keys(distinct_df, "node", ["digest"], last_id=0)
    )

    members_df = _shared_bands(nodes_df, band_samples)
    candidates_df = materialize(
        nodes_df.select("digest", "node", "fingerprint").join(
            members_df, "node", "left_semi"
        )
    )
    candidate_texts_df = (
        broadcast_or_salted_join(texts, candidates_df, "digest")
        .select("node", "fingerprint", "text")
        .dropDuplicates(["node"])
    )
    candidate_texts_df = settled(
        candidate_texts_df.withColumn("length", F.length("text"))
    )
    verify_pairs = partial(
        _filter_by_edit_distance,
        texts=candidate_texts_df,
        share=edit_share,
        max_edits=max_edits,
        band_samples=band_samples,
    )
    components_df = materialize(
        with_root(
            nodes_df.drop("fingerprint", "gram_bands"),
            "node",
            find_verified_edges(members_df, verify_pairs),
        )
    )

    classes_df = materialize(
        components_df.groupBy("root").agg(F.min("first_id").alias("class_id"))
    )
    digest_classes_df = materialize(
        broadcast_or_salted_join(components_df, classes_df, "root").select(
            "digest", "class_id"
        )
    )
    return broadcast_or_salted_join(
        fingerprints_df, digest_classes_df, "digest"
    ).select("doc_id", "fingerprint", "class_id")
