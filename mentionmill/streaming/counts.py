"""Streaming counts: per day, per sliding window, and from separate news and link streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionmill.functions.dates import DAY, HOUR, distinct_dates, utc_date
from mentionmill.operators.daily_counts import DAILY_KEY
from mentionmill.operators.partitioning import (
    anti_join_history,
    estimate_partition_count,
)
from mentionmill.plans.marts import REFRESH_LOOKBACK
from mentionmill.sources.scratch import materialize, settled
from mentionmill.sources.store import (
    Change,
    Store,
    append,
    overwrite,
    overwrite_partitions,
)
from mentionmill.streaming.batches import (
    first_sightings,
    named_mentions,
    raise_counts,
    start,
    store_batches,
)
from mentionmill.tables import LINKS, STAGE, Table

DAILY_NAME_COUNTS = Table(
    "daily_name_counts",
    dict(
        news_date="date",
        news_src="string",
        entity_name="string",
        entity_type="string",
        mention_qnt="bigint",
    ),
    date_column="news_date",
)
# Plain Parquet directory next to the counts, for late and future-dated staging rows.
LATE_ROWS = "untimely_rows"

_PERIOD_KEY = dict(
    period_date="date",
    period_start="timestamp",
    entity_type="string",
    entity_name="string",
)
PERIOD_MENTIONS = Table(
    "period_mentions", dict(_PERIOD_KEY, news_uid="string"), date_column="period_date"
)
PERIOD_COUNTS = Table(
    "period_counts", dict(_PERIOD_KEY, mention_qnt="bigint"), date_column="period_date"
)
PERIOD_TOP = Table(
    "period_top", dict(PERIOD_COUNTS.columns, top_rank="int"), date_column="period_date"
)

DAILY_LINK_COUNTS = Table(
    "daily_link_counts",
    dict(
        entity_id="bigint",
        news_date="date",
        news_src_id="string",
        entity_type_id="string",
        mention_qnt="bigint",
    ),
    date_column="news_date",
)
UNPAIRED_LINKS = Table("unpaired_links", LINKS.columns)
# Join buffer: news and links that may still match a row in a later micro-batch.
WAITING_ROWS = Table(
    "waiting_rows",
    dict(LINKS.columns, news_date="date", news_src_id="string", is_link="boolean"),
)

# Maximum load-time gap between a link and its news item, and each stream's out-of-order tolerance.
JOIN_WINDOW_HOURS = 48
OUT_OF_ORDER_HOURS = 1
_HOUR_MICROS = HOUR * 1_000_000


def count_daily_names(
    stage: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain news counts per day, source and entity name from a stream of staging rows in load order.

    A row is counted if it is loaded on its publication date or within the next two days. Starts two
    queries: the counts, and a side output of late and future-dated rows.
    """
    dated_df = stage.dropna(subset=list(STAGE.columns)).withColumn(
        "news_date", utc_date("news_datetime")
    )
    delay = F.datediff(utc_date("load_date"), "news_date")
    is_on_time = delay.between(0, REFRESH_LOOKBACK)
    # Only on-time rows advance the watermark, so a future-dated row cannot evict a day's state early.
    on_time_df = (
        named_mentions(dated_df.filter(is_on_time))
        .withColumn(
            "day_end",
            F.timestamp_seconds((F.unix_date("news_date").cast("bigint") + 1) * DAY),
        )
        .withWatermark("day_end", f"{REFRESH_LOOKBACK + 1} days")
    )
    mentions = first_sightings(
        on_time_df,
        ["day_end", "news_date", "news_src", "entity_name", "entity_type", "news_uid"],
    )
    rejected_df = dated_df.filter(~is_on_time).withColumn(
        "reason", F.when(delay < 0, "future").otherwise("late")
    )
    side_output = rejected_df.writeStream.format("parquet").option(
        "path", f"{folder}/{LATE_ROWS}"
    )

    def build_changes(store: Store, batch_df: DataFrame) -> list[Change]:
        return [
            raise_counts(
                store, DAILY_NAME_COUNTS, batch_df.withColumn("mention_qnt", F.lit(1))
            )
        ]

    return [
        store_batches(
            mentions, folder, DAILY_NAME_COUNTS.name, build_changes, every, "update"
        ),
        start(side_output, folder, LATE_ROWS, every),
    ]


def rank_sliding_periods(
    stage: DataFrame,
    folder: str,
    every: str | None = None,
    length: str = "6 hours",
    step: str = "2 hours",
    top: int = 10,
) -> StreamingQuery:
    """Maintain the ``top`` names per entity type and sliding window. Late rows always update their windows.

    With unbounded lateness, no watermark could evict state. Previously seen mentions are stored in a
    table instead, and each micro-batch reads only the date partitions it affects.
    """
    windowed_df = named_mentions(stage, "news_datetime").withColumn(
        "period", F.window("news_datetime", length, step)
    )
    period_start = F.col("period.start")
    key_cols = list(PERIOD_MENTIONS.columns)
    mentions = windowed_df.withColumns(
        {"period_date": utc_date(period_start), "period_start": period_start}
    ).select(*key_cols)
    # Spark also applies the rank limit before the shuffle, so even a high-volume window shuffles few rows.
    rank = F.row_number().over(
        Window.partitionBy("period_start", "entity_type").orderBy(
            F.desc("mention_qnt"), "entity_name"
        )
    )

    def build_changes(store: Store, batch_df: DataFrame) -> list[Change]:
        batch_df = materialize(batch_df.distinct())
        new_df = materialize(
            anti_join_history(
                batch_df,
                store.read(PERIOD_MENTIONS, distinct_dates(batch_df, "period_date")),
                key_cols,
            )
        )
        counts = raise_counts(
            store, PERIOD_COUNTS, new_df.withColumn("mention_qnt", F.lit(1))
        )
        top_df = counts.rows.withColumn("top_rank", rank).filter(
            F.col("top_rank") <= top
        )
        return [
            append(PERIOD_MENTIONS, new_df),
            counts,
            overwrite_partitions(PERIOD_TOP, top_df, counts.replaced_dates),
        ]

    return store_batches(mentions, folder, PERIOD_TOP.name, build_changes, every)


def _build_expiry_predicate(df: DataFrame) -> Callable[[int], Column]:
    """Build a predicate for rows more than ``hours`` behind both streams, plus the out-of-order tolerance.

    Rows with a null load time can never match, so they expire immediately.
    """
    micros = F.unix_micros("load_time")
    latest = df.agg(
        *(F.max(F.when(F.col("is_link") == side, micros)) for side in (True, False))
    ).first()
    if None in tuple(latest):
        return lambda hours: micros.isNull()
    return lambda hours: micros.isNull() | (
        micros < min(latest) - (hours + OUT_OF_ORDER_HOURS) * _HOUR_MICROS
    )


def _join_links_to_news(df: DataFrame) -> DataFrame:
    """Left join links to news loaded within the join window."""
    num_partitions = estimate_partition_count(df)
    links = (
        df.filter("is_link")
        .select(*LINKS.columns, "is_new")
        .repartition(num_partitions, "news_id")
    )
    news = df.filter("NOT is_link").selectExpr(
        "news_id AS paired_id",
        "news_date",
        "news_src_id",
        "load_time AS news_time",
        "is_new AS has_new_news",
    )
    gap_micros = F.abs(F.unix_micros("news_time") - F.unix_micros("load_time"))
    join_condition = (F.col("news_id") == F.col("paired_id")) & (
        gap_micros <= JOIN_WINDOW_HOURS * _HOUR_MICROS
    )
    # News is the hash join's build side. Links are streamed, so a digest can have any number of them.
    return links.join(
        news.repartition(num_partitions, "paired_id").hint("shuffle_hash"),
        join_condition,
        "left",
    )


def count_daily_links(
    news: DataFrame,
    links: DataFrame,
    entity: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts from a news stream and a link stream, either of which may lag the other.

    Rows match within 48 hours of load time; links still unmatched after that go to ``UNPAIRED_LINKS``.
    A stream-stream join would put every backlog row into the state store. Instead, each micro-batch uses
    a batch join, and only unexpired rows are buffered, in the same commit as the counts.
    """
    combined_stream = links.select(
        *LINKS.columns, F.lit(True).alias("is_link")
    ).unionByName(
        news.select(
            "news_id",
            "load_time",
            "news_date",
            "news_src_id",
            F.lit(False).alias("is_link"),
        ),
        allowMissingColumns=True,
    )

    def build_changes(store: Store, batch_df: DataFrame) -> list[Change]:
        buffered_df = store.read(WAITING_ROWS).withColumn("is_new", F.lit(False))
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            buffered_df
        )
        is_expired = _build_expiry_predicate(combined_df)
        is_matched = F.col("news_date").isNotNull()
        should_emit = F.when(is_matched, F.expr("is_new OR has_new_news")).otherwise(
            is_expired(JOIN_WINDOW_HOURS)
        )
        unmatched_link = F.when(~is_matched, F.struct(*LINKS.columns)).alias(
            "lone_link"
        )
        resolved_df = settled(
            _join_links_to_news(combined_df)
            .filter(should_emit)
            .select(*DAILY_KEY[:3], unmatched_link)
        )
        counts = (
            resolved_df.filter(is_matched)
            .groupBy(*DAILY_KEY[:3])
            .agg(F.count("*").alias("mention_qnt"))
        )
        counts_with_type = counts.join(
            entity.select("entity_id", "entity_type_id").dropna(), "entity_id"
        )
        # Retain news until all its possible links expire, so a matched link is never reported as unmatched.
        should_evict = F.when(
            F.col("is_link"), is_expired(JOIN_WINDOW_HOURS)
        ).otherwise(is_expired(2 * JOIN_WINDOW_HOURS))
        return [
            raise_counts(store, DAILY_LINK_COUNTS, settled(counts_with_type)),
            append(
                UNPAIRED_LINKS, resolved_df.filter(~is_matched).select("lone_link.*")
            ),
            overwrite(WAITING_ROWS, combined_df.filter(~should_evict)),
        ]

    return store_batches(
        combined_stream, folder, DAILY_LINK_COUNTS.name, build_changes, every
    )
