"""Sessionizes mentions into bursts: periods of news coverage of an entity with no long gap.

Spark's session windows would need all of a burst's UIDs in a single state row, and a frequently mentioned
entity's burst never closes. Instead, an open burst is one summary row that each micro-batch updates incrementally.
Mentions are appended to the date-partitioned ``sightings`` table, which is only scanned to deduplicate UIDs per burst.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionmill.functions.dates import HOUR, DateRange, time_bucket, utc_date
from mentionmill.operators.partitioning import (
    anti_join_history,
    broadcast_or_salted_join,
    semi_join_history,
)
from mentionmill.sources.scratch import materialize
from mentionmill.sources.store import Change, Store, append, overwrite
from mentionmill.streaming.batches import named_mentions, store_batches
from mentionmill.streaming.mentions import NAME_KEY
from mentionmill.tables import Table

SESSION_GAP_HOURS = 2
LATENESS_HOURS = 48
MIN_NEWS = 3

_BURST_COLUMNS = dict(
    entity_name="string",
    entity_type="string",
    burst_start="timestamp",
    burst_end="timestamp",
    news_count="bigint",
)
CLOSED_BURSTS = Table("closed_bursts", dict(_BURST_COLUMNS, source_count="bigint"))
OPEN_BURSTS = Table("open_bursts", dict(_BURST_COLUMNS, sources="array<string>"))
SIGHTINGS = Table(
    "sightings",
    dict(
        entity_name="string",
        entity_type="string",
        news_uid="string",
        news_datetime="timestamp",
        news_date="date",
    ),
    date_column="news_date",
)
_BURST_KEY = [*NAME_KEY, "burst_start"]


def _merge_bursts(open_bursts_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a micro-batch into the open bursts. ``base`` holds the earliest open burst in each merged burst.

    A time bucket the size of the session gap cannot span two bursts, so only each entity's buckets need sorting.
    """
    buckets_df = batch.groupBy(
        *NAME_KEY, time_bucket("news_datetime", SESSION_GAP_HOURS * HOUR).alias("slot")
    ).agg(
        F.min("news_datetime").alias("burst_start"),
        F.max("news_datetime").alias("burst_end"),
        F.collect_set("news_src").alias("sources"),
    )
    entity_window = Window.partitionBy(*NAME_KEY).orderBy("burst_start")
    max_prior_end = F.max("burst_end").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        open_bursts_df.unionByName(buckets_df, allowMissingColumns=True)
        .withColumn(
            "after_pause",
            F.col("burst_start")
            > max_prior_end + F.expr(f"INTERVAL {SESSION_GAP_HOURS} HOURS"),
        )
        .withColumn("pauses", F.count_if("after_pause").over(entity_window))
        .groupBy(*NAME_KEY, "pauses")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.array_distinct(F.flatten(F.collect_set("sources"))).alias("sources"),
            F.expr(
                "min((burst_start, burst_end, news_count)) FILTER (WHERE news_count IS NOT NULL) AS base"
            ),
        )
    )


def _count_new_uids(
    bursts_df: DataFrame, recent_df: DataFrame, history_df: DataFrame, start_date: date
) -> DataFrame:
    """Count each burst's distinct UIDs in ``recent_df``, excluding those already counted in its ``base`` burst."""
    burst_dates = F.sequence(
        F.greatest(utc_date("burst_start"), F.lit(start_date)), utc_date("burst_end")
    )
    burst_days_df = (
        bursts_df.filter(utc_date("burst_end") >= start_date)
        .withColumn("news_date", F.explode(burst_dates))
        .drop("sources")
    )
    candidates_df = materialize(
        broadcast_or_salted_join(recent_df, burst_days_df, [*NAME_KEY, "news_date"])
        .filter(
            "news_datetime BETWEEN burst_start AND burst_end AND (is_new OR news_datetime > base.burst_end)"
        )
        .select(*_BURST_KEY, "news_uid", "base")
        .distinct()
    )
    mention_key = [*NAME_KEY, "news_uid"]
    matched_history_df = semi_join_history(
        history_df, candidates_df.filter("base IS NOT NULL"), mention_key
    )
    counted_df = candidates_df.join(matched_history_df, mention_key).filter(
        "news_datetime BETWEEN base.burst_start AND base.burst_end"
    )
    new_uids_df = candidates_df.join(counted_df, [*_BURST_KEY, "news_uid"], "left_anti")
    return new_uids_df.groupBy(*_BURST_KEY).agg(F.count("*").alias("gained"))


def _finalize_bursts(bursts_df: DataFrame) -> DataFrame:
    qualifying_df = bursts_df.filter(F.col("news_count") >= MIN_NEWS).withColumn(
        "source_count", F.size("sources").cast("bigint")
    )
    return qualifying_df.select(*CLOSED_BURSTS.columns)


def _build_changes(store: Store, batch: DataFrame) -> list[Change]:
    batch = batch.withColumn("news_date", utc_date("news_datetime"))
    open_bursts_df = store.read(OPEN_BURSTS)
    start_date, end_date, max_load_seconds = batch.agg(
        F.min("news_date"),
        utc_date(F.max("load_date")),
        F.unix_seconds(F.max("load_date")),
    ).first()
    min_open_date, max_open_date = open_bursts_df.agg(
        utc_date(F.min("burst_start")), utc_date(F.max("burst_end"))
    ).first()
    end_date = max(end_date, max_open_date or end_date)
    # A burst merged into an earlier one starts after some row in this batch, so this range covers its mentions.
    recent_history_df = store.read(SIGHTINGS, DateRange(start_date, end_date))
    mentions_df = materialize(batch.select(*SIGHTINGS.columns).distinct())
    new_mentions_df = materialize(
        anti_join_history(mentions_df, recent_history_df, mentions_df.columns)
    )
    recent_df = new_mentions_df.withColumn("is_new", F.lit(True)).unionByName(
        recent_history_df.withColumn("is_new", F.lit(False))
    )

    bursts_df = materialize(_merge_bursts(open_bursts_df, batch))
    increments_df = _count_new_uids(
        bursts_df,
        recent_df,
        store.read(SIGHTINGS, DateRange(min_open_date or start_date, end_date)),
        start_date,
    )
    news_count = F.expr("ifnull(base.news_count, 0) + ifnull(gained, 0)")
    bursts_df = materialize(
        bursts_df.join(increments_df, _BURST_KEY, "left").withColumn(
            "news_count", news_count
        )
    )
    # Close a burst once no row arriving within the allowed lateness could extend it.
    is_closed = (
        F.unix_seconds("burst_end")
        < max_load_seconds - (LATENESS_HOURS + SESSION_GAP_HOURS) * HOUR
    )
    return [
        append(SIGHTINGS, new_mentions_df),
        append(CLOSED_BURSTS, _finalize_bursts(bursts_df.filter(is_closed))),
        overwrite(OPEN_BURSTS, bursts_df.filter(~is_closed)),
    ]


def track_bursts(
    stage: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track bursts in a stream of staged rows in load order. A row up to 48 hours late can still merge two bursts."""
    delay_micros = F.unix_micros("load_date") - F.unix_micros("news_datetime")
    eligible_df = named_mentions(stage, "news_src").filter(
        delay_micros.between(0, LATENESS_HOURS * HOUR * 1_000_000)
    )
    return store_batches(eligible_df, folder, "bursts", _build_changes, every)


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all closed and open bursts with at least ``MIN_NEWS`` news items."""
    store = Store(spark, folder)
    return store.read(CLOSED_BURSTS).unionByName(
        _finalize_bursts(store.read(OPEN_BURSTS))
    )
