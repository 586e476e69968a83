"""Parse RSS feed documents into timestamped, validated news items."""

from __future__ import annotations

from codecs import iterdecode
from collections import deque
from collections.abc import Iterable, Iterator
from io import StringIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.functions.dates import DEFAULT_ZONE, parse_publication_timestamp
from mentionmill.functions.file_names import source_code
from mentionmill.operators.partitioning import ensure_parallelism
from mentionmill.session import limit_batch_bytes

MAX_UID_LENGTH = 255
# An element tree takes about ten times the document's size in memory, so large documents are streamed in chunks.
WHOLE_BYTES, PIECE_BYTES = 1024 * 1024, 64 * 1024
# A task flushes its buffered entries once their total text length or their count reaches these limits.
PASSED_LENGTH, PASSED_ENTRIES = 256 * 1024, 2_000

# Maps each output column to the RSS item child element it is read from.
ITEM_CHILDREN = {"guid": "guid", "pub_date": "pubDate", "description": "description"}
_PARSED = pa.schema(
    dict(
        file_name=pa.string(),
        item_no=pa.int32(),
        **dict.fromkeys(ITEM_CHILDREN, pa.string()),
        content=pa.binary(),
    )
)
_PARSED_SCHEMA = "file_name string, item_no int, guid string, pub_date string, description string, content binary"


def _extract_item_fields(item: ElementTree.Element) -> tuple:
    return tuple(map(item.findtext, ITEM_CHILDREN.values()))


def _list_items(content: bytes) -> list[tuple]:
    try:
        # Fetchers store feeds as UTF-8 but keep the original encoding declaration.
        document = content.decode()
    except UnicodeDecodeError:
        document = content
    return [
        _extract_item_fields(item)
        for item in ElementTree.fromstring(document).iterfind("channel/item")
    ]


def _iter_chunks(content: memoryview) -> Iterator[memoryview]:
    return (
        content[start : start + PIECE_BYTES]
        for start in range(0, len(content), PIECE_BYTES)
    )


def _is_utf8(content: memoryview) -> bool:
    try:
        deque(iterdecode(_iter_chunks(content), "utf-8"), maxlen=0)
    except UnicodeDecodeError:
        return False
    return True


class _ItemCollector:
    """XMLParser target that collects the same fields as ``_list_items`` without building an element tree."""

    def __init__(self) -> None:
        self._items: list[tuple] = []
        self._depth = 0
        self._in_channel = False
        self._in_item = False
        self._children: dict[str, StringIO] = {}
        self._text: StringIO | None = None

    def start(self, tag: str, _: dict) -> None:
        self._depth, self._text = self._depth + 1, None
        if self._depth == 2:
            self._in_channel = tag == "channel"
        elif self._depth == 3:
            self._in_item, self._children = self._in_channel and tag == "item", {}
        elif (
            self._depth == 4
            and self._in_item
            and tag in ITEM_CHILDREN.values()
            and tag not in self._children
        ):
            self._text = self._children[tag] = StringIO()

    def data(self, text: str) -> None:
        if self._text is not None:
            self._text.write(text)

    def end(self, _: str) -> None:
        if self._depth == 3 and self._in_item:
            buffers = map(self._children.get, ITEM_CHILDREN.values())
            self._items.append(
                tuple(
                    None if buffer is None else buffer.getvalue() for buffer in buffers
                )
            )
        self._depth, self._text = self._depth - 1, None

    def take(self) -> list[tuple]:
        """Return and clear the items completed since the last call."""
        completed_items, self._items = self._items, []
        return completed_items


def _iter_parser_input(content: memoryview) -> Iterator[str | memoryview]:
    return (
        iterdecode(_iter_chunks(content), "utf-8")
        if _is_utf8(content)
        else _iter_chunks(content)
    )


def _validate_xml(content: memoryview) -> None:
    """Raise if the document is not well-formed. The parser target has no callbacks, so no content is retained."""
    parser = ElementTree.XMLParser(target=object())
    for chunk in _iter_parser_input(content):
        parser.feed(chunk)
    parser.close()


def _iter_items(content: memoryview) -> Iterator[tuple]:
    """Stream the same items as ``_list_items``, holding only one chunk's items in memory at a time."""
    collector = _ItemCollector()
    parser = ElementTree.XMLParser(target=collector)
    for chunk in _iter_parser_input(content):
        parser.feed(chunk)
        yield from collector.take()
    parser.close()
    yield from collector.take()


def _can_parse_in_memory(content: memoryview) -> bool:
    # DTD entities and default attributes can expand a small document into a huge tree.
    # Strip null bytes so that a UTF-16 DOCTYPE is detected too.
    return len(content) <= WHOLE_BYTES and b"<!DOCTYPE" not in bytes(content).replace(
        b"\0", b""
    )


def _read_items(content: memoryview) -> Iterable[tuple] | None:
    """Return a document's items, or None if it is not well-formed.

    A parse error at the end invalidates every item, so a streamed document is read twice: once to
    validate it and once to yield its items.
    """
    try:
        if _can_parse_in_memory(content):
            return _list_items(bytes(content))
        _validate_xml(content)
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    return _iter_items(content)


def _iter_entries(files: pa.RecordBatch) -> Iterator[tuple]:
    for file_name, content in zip(files["file_name"].to_pylist(), files["content"]):
        parsed_items = _read_items(memoryview(content.as_buffer()))
        item_no = 0
        for item_no, fields in enumerate(parsed_items or (), 1):
            yield file_name, item_no, *fields, None
        if item_no == 0:
            yield file_name, 0, None, None, None, (
                content.as_py() if parsed_items is None else None
            )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_length = [], 0
    for entry in (entry for batch in batches for entry in _iter_entries(batch)):
        buffer.append(entry)
        buffered_length += sum(map(len, filter(None, entry[2:])))
        if buffered_length >= PASSED_LENGTH or len(buffer) >= PASSED_ENTRIES:
            yield pa.record_batch(list(zip(*buffer)), schema=_PARSED)
            buffer, buffered_length = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_PARSED)


def to_binary_files(feeds: DataFrame) -> DataFrame:
    """Convert fetched (file_name, feed_xml) rows to the (file_name, content) schema read from a landing directory."""
    return ensure_parallelism(feeds).select(
        "file_name", F.col("feed_xml").cast("binary").alias("content")
    )


def parse_feeds(files: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Parse feed files into one entry per item, or a single entry with ``item_no`` 0 for a file with no items.

    ``reason`` explains why an entry cannot be staged, and a malformed file keeps its raw ``content``.
    Spark's XML reader is not used because it keeps nested markup in an element's text instead of
    ending the text at the first child element.
    """
    limit_batch_bytes(files.sparkSession)
    parsed = files.select("file_name", "content").mapInArrow(_parse, _PARSED_SCHEMA)
    entries = parsed.select(
        "file_name",
        "item_no",
        source_code().alias("news_src"),
        *ITEM_CHILDREN,
        parse_publication_timestamp(F.col("pub_date"), zone).alias("news_datetime"),
        "content",
    )
    rejection_reason = (
        F.when(F.col("content").isNotNull(), "malformed_file")
        .when(F.col("item_no") == 0, None)
        .when(
            F.col("description").isNull() | (F.col("description") == ""),
            "no_description",
        )
        .when(F.col("guid").isNull(), "no_guid")
        .when(F.length("guid") > MAX_UID_LENGTH, "long_guid")
        .when(F.col("news_datetime").isNull(), "bad_date")
    )
    return entries.withColumn("reason", rejection_reason)


def items(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("item_no") > 0)


def filter_valid_items(entries: DataFrame) -> DataFrame:
    return items(entries).filter(F.col("reason").isNull())


def filter_rejected_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("reason").isNotNull())


def count_items(entries: DataFrame) -> DataFrame:
    """Count the total, valid and rejected items per file, and flag whether the file is well-formed."""
    is_item = F.col("item_no") > 0
    is_rejected = F.col("reason").isNotNull()
    return entries.groupBy("file_name", "news_src").agg(
        F.every(F.col("content").isNull()).alias("well_formed"),
        F.count_if(is_item).alias("item_count"),
        F.count_if(is_item & ~is_rejected).alias("valid_count"),
        F.count_if(is_item & is_rejected).alias("rejected_count"),
    )
