"""Byte-pair encoding via a lookup table of distinct words, and decoding via a lookup table of pieces.

Words repeat across a corpus, so each distinct word is encoded once and its token ids are joined back to its
occurrences. The most frequent words, up to the broadcast limit, use a broadcast join, which also keeps hot
keys out of the shuffle. Only occurrences of the remaining words go through a shuffle join.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextvars import copy_context
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from mentionmill.llm.batches import (
    lengths_to_offsets,
    to_byte_buffers,
    from_byte_buffers,
    positions_in_runs,
)
from mentionmill.llm.corpus import document_key, read_vocabulary
from mentionmill.operators.partitioning import broadcast_limit, ensure_parallelism
from mentionmill.sources.scratch import scratch_scope, settled

_LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
# Split text only where the tokenizer also splits, regardless of either side's Unicode version: at spaces and
# newlines, and before this pattern (a tab, a carriage return, or common punctuation after a Latin letter).
_MARK = rf"[.,;:!?\t\r](?<=[{_LATIN_LETTERS}].|[\t\r])"
# The normalizer and pre-tokenizer settings for which those splits are safe.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A byte-level tokenizer attaches whitespace to the following token, so text is split at the end of each word.
_WORD_END_PATTERN = r"(?U)(?=[ \n])(?<=\S)"
# Byte-level pieces map printable Latin-1 bytes to themselves, and the other bytes to code points from U+0100 upward.
_PRINTABLE = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE}
_CHAR_TO_BYTE |= {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), 0x100)
}

# Per-row overhead of a broadcast table, excluding the word and ids: row headers, padding and hash slots.
ENTRY_BYTES = 112
# Number of hash buckets that break ties between words of similar frequency, to fill the broadcast limit closely.
TIE_BREAK_BUCKETS = 64
# Sending a row to Python costs far more than a broadcast join, so each row looks up several words or ids.
# At around 30 items per row, the joins take twice as long.
ITEMS_PER_PART = 12
PARTS_PER_BATCH = 20_000


def _is_word_end(spec: dict) -> bool:
    first_pre_tokenizer = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    return (
        all(
            step in NORMALIZERS
            for step in (spec["normalizer"] or {}).get(
                "normalizers", [spec["normalizer"]]
            )
        )
        and first_pre_tokenizer.get("pattern") == {"Regex": SPLIT_PATTERN}
        and spec["decoder"] is None
    )


def _is_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    decoder = spec["decoder"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(token["rstrip"] for token in spec["added_tokens"])
    )


def _piece_to_bytes(piece: str) -> bytes:
    """Convert a byte-level piece to raw bytes. Added tokens with unmapped characters are encoded as UTF-8."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, piece))
        if _CHAR_TO_BYTE.keys() >= set(piece)
        else piece.encode()
    )


class WordBpe:
    """A BPE tokenizer, loaded from a ``tokenizers`` file, whose merges never cross word boundaries.

    A word-end tokenizer drops whitespace and decodes to space-separated pieces. A byte-level tokenizer
    preserves every byte and decodes to the original text. Any other type is rejected.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(read_vocabulary(path)) | {"truncation": None, "padding": None}
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.is_byte_level = _is_byte_level(spec)
        if not (self.is_byte_level or _is_word_end(spec)) or re.search(
            r"[\s.,;:!?]", "".join(added_tokens)
        ):
            raise ValueError(
                f"{path} is not a word-end BPE tokenizer nor a byte-level one that works word by word"
            )
        self.definition = json.dumps(spec)
        self.separator, to_bytes = (
            (b"", _piece_to_bytes) if self.is_byte_level else (b" ", str.encode)
        )
        vocab_items = chain(spec["model"]["vocab"].items(), added_tokens.items())
        self.pieces = {
            token_id: self.separator + to_bytes(piece)
            for piece, token_id in vocab_items
        }
        # Store ids in the narrowest dtype that leaves one value free for the gap sentinel.
        self.gap = (
            np.uint16(2**16 - 1)
            if max(self.pieces) < 2**16 - 1
            else np.uint32(2**32 - 1)
        )

    def words(self, text: Column | str) -> Column:
        """Split text into words. Some may be empty or contain uncommon separators, which the tokenizer handles."""
        text = F.coalesce(text, F.lit(""))
        if self.is_byte_level:
            return F.split(text, _WORD_END_PATTERN)
        return F.split(
            F.regexp_replace(F.replace(text, F.lit("\n"), F.lit(" ")), _MARK, " $0"),
            " ",
        )


def _encode_words(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, kind: np.dtype
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition.value)
    for batch in batches:
        encoded = [
            tokenizer.encode(word, add_special_tokens=False).ids
            for word in batch["word"].to_pylist()
        ]
        data = np.fromiter(chain.from_iterable(encoded), kind).view(np.uint8)
        offsets = kind.itemsize * lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        yield batch.append_column("ids", from_byte_buffers(data, offsets, pa.binary()))


def build_word_table(documents: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Build a table of each distinct ``word``, its frequency (``uses``) and its token ``ids`` packed as bytes."""
    occurrences = ensure_parallelism(documents.select("text")).select(
        F.explode(tokenizer.words("text")).alias("word")
    )
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("uses"))
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer.definition)
    encode_words = partial(
        _encode_words, definition=definition, kind=tokenizer.gap.dtype
    )
    return settled(
        word_counts.mapInArrow(encode_words, "word string, uses bigint, ids binary")
    )


def _is_common(word_table: DataFrame) -> Column:
    """Return a predicate that selects the most frequent words that fit within the broadcast limit."""
    bucket = F.floor(4 * F.log2("uses")) * TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64("word"), F.lit(TIE_BREAK_BUCKETS)
    )
    bucket_sizes = word_table.groupBy(bucket).agg(
        F.sum(F.octet_length("word") + F.octet_length("ids") + ENTRY_BYTES)
    )
    remaining_bytes = broadcast_limit(word_table)
    for bucket_id, size in sorted(bucket_sizes.collect(), reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return bucket > bucket_id
    return F.lit(True)


def _force_single_evaluation(value: Column) -> Column:
    """Make a column nondeterministic so that codegen cannot defer it past an explode and evaluate it per item."""
    return F.when(F.spark_partition_id() >= 0, value)


def _lookup_rare_word_ids(
    texts: DataFrame, common: DataFrame, rare: DataFrame, tokenizer: WordBpe
) -> DataFrame:
    """For each document with rare words, return their token ids in order, with a gap sentinel after each word."""
    keyed = texts.withColumn("key", _force_single_evaluation(F.col("key")))
    gap = tokenizer.gap.tobytes()
    occurrences = keyed.select(
        "key.*", F.posexplode(tokenizer.words("text")).alias("position", "word")
    )
    rare_occurrences = occurrences.join(
        F.broadcast(common.select("word")), "word", "left_anti"
    ).join(rare, "word")
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    packed_ids = F.unhex(
        F.array_join(
            F.transform(ordered_ids, lambda ids: F.hex(F.concat(ids, F.lit(gap)))), ""
        )
    )
    by_document = rare_occurrences.groupBy("doc_id", "text_hash").agg(
        packed_ids.alias("rare_ids")
    )
    return by_document.select(F.struct("doc_id", "text_hash").alias("key"), "rare_ids")


def _broadcast_lookup(
    df: DataFrame,
    passthrough_cols: Sequence[Column],
    items: Column,
    lookup_table: DataFrame,
    missing: bytes,
) -> DataFrame:
    """Join each row's items to an (item, bytes) lookup table, returning the bytes in ``part`` rows of a few items.

    A broadcast join preserves input order, so the parts of a row stay contiguous and ordered. The first
    part has ``is_first`` set and holds the values of ``passthrough_cols``.
    """
    names = [f"carried_{i}" for i in range(len(passthrough_cols))]
    slots = range(ITEMS_PER_PART)
    prepared = df.select(
        *map(_force_single_evaluation, [*passthrough_cols, items])
    ).toDF(*names, "items")
    parts = prepared.withColumn(
        "position",
        F.expr(f"explode(sequence(0, ifnull(array_size(items), 0), {len(slots)}))"),
    )
    for slot in slots:
        parts = parts.withColumn("item", F.get("items", F.col("position") + slot))
        parts = parts.join(
            F.broadcast(lookup_table.toDF("item", f"bytes_{slot}")), "item", "left"
        )
    return parts.select(
        F.expr("position = 0 AS is_first"),
        F.concat(
            *(F.coalesce(f"bytes_{slot}", F.lit(missing)) for slot in slots)
        ).alias("part"),
        *(F.expr(f"if(position = 0, {name}, NULL) AS {name}") for name in names),
    )


def _reassemble_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """Reassemble lookup parts into rows, yielding pass-through columns, concatenated bytes and row offsets."""

    def merge_parts(buffered: list[pa.RecordBatch]):
        parts = pa.concat_batches(buffered)
        starts, (data, offsets) = np.flatnonzero(parts["is_first"]), to_byte_buffers(
            parts["part"]
        )
        return (
            [column.take(starts) for column in parts.columns[2:]],
            data,
            offsets[np.append(starts, len(parts))],
        )

    buffered, buffered_rows = [], 0
    for batch in batches:
        if buffered_rows >= PARTS_PER_BATCH and batch["is_first"].true_count:
            split_point = int(np.argmax(batch["is_first"]))
            yield merge_parts([*buffered, batch[:split_point]])
            buffered, buffered_rows, batch = [], 0, batch[split_point:]
        buffered.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield merge_parts(buffered)


def _assemble_ids(
    batches: Iterator[pa.RecordBatch], gap: np.unsignedinteger
) -> Iterator[pa.RecordBatch]:
    """Replace each document's gap sentinels with its rare-word ids, in order. Leftover gaps only pad the last part."""
    for (doc_ids, rare_ids), data, offsets in _reassemble_rows(batches):
        (common_ids, offsets), (rare_ids, rare_offsets) = (
            (values.view(gap.dtype), byte_offsets // gap.itemsize)
            for values, byte_offsets in [(data, offsets), to_byte_buffers(rare_ids)]
        )
        gaps = np.flatnonzero(common_ids == gap)
        rare_ends = np.flatnonzero(rare_ids == gap)
        rare_counts = np.diff(np.searchsorted(rare_ends, rare_offsets))
        rare_gaps = gaps[
            np.repeat(np.searchsorted(gaps, offsets[:-1]), rare_counts)
            + positions_in_runs(rare_counts)
        ]
        token_counts = (common_ids != gap).astype(np.int64)
        token_counts[rare_gaps] = np.diff(rare_ends, prepend=-1) - 1
        ids, offsets = (
            np.repeat(common_ids, token_counts),
            lengths_to_offsets(token_counts)[offsets],
        )
        ids[ids == gap] = rare_ids[rare_ids != gap]
        packed_ids = from_byte_buffers(ids.astype("<u4"), 4 * offsets, pa.binary())
        id_lists = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        yield pa.record_batch(
            {"doc_id": doc_ids, "ids": id_lists, "packed_ids": packed_ids}
        )


def encode(documents: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Tokenize each document, returning its ``doc_id``, its token ``ids`` and their binary form, ``packed_ids``.

    The ids match the ``tokenizers`` library's output without added special tokens, truncation or padding.
    Packed ids are little-endian uint32 values, as training data loaders expect. Null or blank text yields
    no ids. Rows with a null or duplicate ``doc_id`` each get their own result; other columns are ignored.
    """
    texts = ensure_parallelism(documents.select(document_key().alias("key"), "text"))
    outer_context = copy_context()
    # The full word table is released when this scope exits, before the texts are shuffled.
    with scratch_scope(documents.sparkSession):
        word_table = build_word_table(documents, tokenizer)
        is_common = _is_common(word_table)
        common = outer_context.run(
            settled, word_table.filter(is_common).select("word", "ids")
        )
        rare_ids = outer_context.run(
            settled,
            _lookup_rare_word_ids(
                texts, common, word_table.filter(~is_common), tokenizer
            ),
        )
    texts = texts.join(rare_ids, "key", "left")
    passthrough_cols = F.col("key.doc_id"), F.col("rare_ids")
    parts = _broadcast_lookup(
        texts,
        passthrough_cols,
        tokenizer.words("text"),
        common,
        missing=tokenizer.gap.tobytes(),
    )
    assemble = partial(_assemble_ids, gap=tokenizer.gap)
    return parts.mapInArrow(
        assemble, "doc_id bigint, ids array<int>, packed_ids binary"
    )


def _assemble_texts(
    batches: Iterator[pa.RecordBatch], names: list[str], separator: bytes
) -> Iterator[pa.RecordBatch]:
    for passthrough_cols, data, offsets in _reassemble_rows(batches):
        texts = [
            str(data[start + len(separator) : end], errors="replace")
            for start, end in pairwise(offsets.tolist())
        ]
        yield pa.record_batch([*passthrough_cols, pa.array(texts, pa.string())], names)


def decode(encoded: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Replace the ``ids`` column with its ``decoded`` text, including special tokens.

    As in the ``tokenizers`` library, out-of-vocabulary ids are skipped and invalid UTF-8 bytes become U+FFFD.
    Null ids are also skipped, and a null or empty array decodes to an empty string. Other columns pass
    through, except that an existing ``decoded`` column is replaced.
    """
    pieces = pa.table(
        {
            "id": pa.array(list(tokenizer.pieces), pa.int32()),
            "piece": list(tokenizer.pieces.values()),
        }
    )
    passthrough_schema = encoded.drop("ids", "decoded").schema
    passthrough_cols = [
        encoded[f"`{name.replace('`', '``')}`"] for name in passthrough_schema.names
    ]
    parts = _broadcast_lookup(
        encoded,
        passthrough_cols,
        F.col("ids"),
        encoded.sparkSession.createDataFrame(pieces),
        missing=b"",
    )
    schema = StructType(list(passthrough_schema)).add("decoded", "string")
    return parts.mapInArrow(
        partial(_assemble_texts, names=schema.names, separator=tokenizer.separator),
        schema,
    )
