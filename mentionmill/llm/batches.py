"""Helpers for processing Arrow text batches within a task, in slices of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mentionmill.session import BATCH_BYTES, limit_batch_bytes

SLICE_BYTES = BATCH_BYTES
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return np.arange(offsets[-1], dtype=np.int32) - np.repeat(offsets[:-1], lengths)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )
    # Python workers are reused across tasks, so an idle worker would otherwise retain Arrow's freed memory.
    pa.default_memory_pool().release_unused()


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. Nulls are treated as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the count per text. Nulls are treated as empty."""
    utf32_bytes = to_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le")
    return (
        np.frombuffer(utf32_bytes, "<u4"),
        pc.utf8_length(texts).fill_null(0).to_numpy(),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 output function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def time_major_layout(lengths: np.ndarray) -> tuple[np.ndarray, Sequence[int]]:
    """Compute a time-major layout, so that a recurrence can be vectorized across sequences.

    Returns each element's new index and the step offsets. Step t holds the t-th element of every sequence that
    has one, longest sequence first, so the sequences in each step are a prefix of those in the previous step.
    """
    rank = np.empty(len(lengths), np.int32)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ).astype(np.int32)
    return step_offsets[positions_in_runs(lengths)] + np.repeat(
        rank, lengths
    ), memoryview(step_offsets)


def valid_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark accepts them but Arrow does not."""
    return F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to size-bounded slices of a text column. ``mapper_factory`` creates it once per task.

    Uses a scalar UDF so that several such columns in one query share a Python worker; iterator UDFs would not.
    """
    limit_batch_bytes(SparkSession.active())
    mapper_cache = []

    @F.arrow_udf(result_type)
    def apply_mapper(texts: pa.Array) -> pa.Array:
        if not mapper_cache:
            mapper_cache.append(mapper_factory())
        return pa.concat_arrays(
            [
                mapper_cache[0](texts[text_slice])
                for text_slice in text_slices(texts, slice_bytes)
            ]
        )

    return apply_mapper(valid_text(text))
