"""Warehouse table definitions."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name, its columns with their Spark types, and the date column it is partitioned by."""

    name: str
    columns: dict[str, str]
    date_column: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


FEED_FILES = Table("feed_files", dict(file_name="string", feed_xml="string"))
GAZETTEER = Table(
    "gazetteer", dict(surface_form="string", entity_nm="string", entity_type="string")
)
LABELED_TEXTS = Table(
    "labeled_texts",
    dict(
        text_id="bigint",
        news_text="string",
        is_test="boolean",
        spans="array<struct<start_pos: int, end_pos: int, entity_type: string, entity_nm: string>>",
    ),
)

SOURCES = Table("ref_news_src", dict(news_src_id="string", news_src_name="string"))
ENTITY_TYPES = Table(
    "ref_entity_type", dict(entity_type_id="string", entity_type_name="string")
)
SYNONYMS = Table(
    "ref_synonyms", dict(synonym_nm="string", entity_nm="string", load_time="timestamp")
)
EXCEPTIONS = Table(
    "ref_exceptions",
    dict(entity_name="string", load_time="timestamp", entity_type_id="string"),
)

STAGE = Table(
    "stg_news",
    dict(
        news_datetime="timestamp",
        news_src="string",
        news_uid="string",
        entity_nm="string",
        entity_type="string",
        load_date="timestamp",
    ),
)
# The same physical table with lineage columns: source file and item number (null for imported rows).
TRACED_STAGE = Table(STAGE.name, dict(STAGE.columns, file_name="string", item_no="int"))

NEWS = Table(
    "news",
    dict(
        news_id="bigint",
        news_date="date",
        load_time="timestamp",
        news_src_id="string",
        news_external_uid="string",
    ),
    date_column="news_date",
)
ENTITY = Table(
    "entity",
    dict(
        entity_id="bigint",
        entity_name="string",
        load_time="timestamp",
        entity_type_id="string",
    ),
)
LINKS = Table(
    "news_x_entity", dict(news_id="bigint", entity_id="bigint", load_time="timestamp")
)
# The same table as stored in the warehouse: partitioned by news date (null if the news item is missing).
DATED_LINKS = Table(
    LINKS.name, dict(LINKS.columns, news_date="date"), date_column="news_date"
)

DAILY_MENTIONS = Table(
    "dm_mentions",
    dict(
        entity_id="bigint",
        news_date="date",
        news_src_id="string",
        entity_type_id="string",
        mention_qnt="bigint",
        load_time="timestamp",
    ),
    date_column="news_date",
)
MENTION_STATS = Table(
    "dm_mentions_stat",
    dict(
        actual_date="date",
        entity_id="bigint",
        news_src_id="string",
        entity_type_id="string",
        daily_qnt="bigint",
        daily_rank="int",
        weekly_qnt="bigint",
        weekly_rank="int",
        monthly_qnt="bigint",
        monthly_rank="int",
        load_time="timestamp",
    ),
    date_column="actual_date",
)

FEED_LOG = Table(
    "feed_log",
    dict(
        file_name="string",
        size_bytes="bigint",
        modified_ns="bigint",
        news_src="string",
        well_formed="boolean",
        item_count="bigint",
        valid_count="bigint",
        rejected_count="bigint",
        load_time="timestamp",
    ),
)
# Count increments applied to the daily mart by the latest merge of new links.
DAILY_RISES = Table("dm_mentions_rises", DAILY_MENTIONS.columns)
CAUGHT_UP_LINKS = Table(
    "caught_up_links",
    dict(
        run_start="timestamp",
        news_date="date",
        news_src_id="string",
        news_external_uid="string",
        entity_name="string",
        entity_type_id="string",
    ),
)
MERGED_ENTITIES = Table(
    "merged_entities",
    dict(entity_id="bigint", survivor_id="bigint", load_time="timestamp"),
)

REJECTED_FEEDS = Table(
    "rejected_feeds",
    dict(
        file_name="string",
        item_no="int",
        reason="string",
        guid="string",
        pub_date="string",
        description="string",
        content="binary",
        load_time="timestamp",
    ),
)
REJECTED_TEXTS = Table(
    "rejected_texts",
    dict(text_id="string", text="string", error="string", load_time="timestamp"),
)
REJECTED_STAGE_ROWS = Table(
    "rejected_stage_rows", dict(STAGE.columns, violation="string", copies="bigint")
)
RELEASED_STAGE_ROWS = Table("released_stage_rows", dict(STAGE.columns, copies="bigint"))
LINK_CHANGES = Table("link_changes", dict(LINKS.columns, change_kind="string"))
REJECTED_LINKS = Table("rejected_links", dict(LINKS.columns, reason="string"))

CURATED_TABLES = (SOURCES, ENTITY_TYPES, SYNONYMS, EXCEPTIONS)
MODEL_TABLES = (NEWS, ENTITY, LINKS)
MART_TABLES = (DAILY_MENTIONS, MENTION_STATS)
