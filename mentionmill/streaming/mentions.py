"""Streaming mention deduplication and curator alerts for new entity names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionmill.operators.partitioning import (
    anti_join_history,
    broadcast_or_salted_join,
    semi_join_history,
)
from mentionmill.operators.rules import Rules
from mentionmill.sources.scratch import materialize
from mentionmill.sources.store import Change, Store, append
from mentionmill.streaming.batches import first_sightings, named_mentions, store_batches
from mentionmill.tables import Table

NAME_KEY = ["entity_name", "entity_type"]

MENTIONS = Table(
    "mentions",
    dict(
        news_uid="string",
        entity_name="string",
        entity_type="string",
        first_loaded="timestamp",
    ),
)
NAME_ALERTS = Table(
    "name_alerts",
    dict(
        entity_name="string",
        entity_type="string",
        first_seen="timestamp",
        alert_time="timestamp",
    ),
)
# The first few mentions of each unknown name; the only state needed for alerting.
EARLY_MENTIONS = Table("early_mentions", MENTIONS.columns)


def deduplicate_mentions(
    stage: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each mention from a stream of staging rows in load order.

    No watermark is set, because an item can reappear in a feed at any time.
    """
    first_loaded = F.min("load_date").alias("first_loaded")
    mentions = first_sightings(
        named_mentions(stage, "load_date"), ["news_uid", *NAME_KEY], first_loaded
    )
    return store_batches(
        mentions,
        folder,
        MENTIONS.name,
        lambda _, batch_df: [append(MENTIONS, batch_df)],
        trigger_interval,
        "update",
    )


def alert_on_new_names(
    stage: DataFrame,
    entity: DataFrame,
    rules: Rules,
    folder: str,
    trigger_interval: str | None = None,
    min_news_count: int = 3,
) -> StreamingQuery:
    """Append one alert per name that matches no entity or rule, once it appears in ``min_news_count`` news items."""
    known_names = entity.select(
        F.upper("entity_name").alias("entity_name"),
        F.col("entity_type_id").alias("entity_type"),
    )
    rule_names = rules.synonyms.select("entity_name").union(
        rules.exceptions.select("entity_name")
    )
    # Stored mentions sort first to keep their ranks. Spark also applies the rank limit before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*NAME_KEY).orderBy("is_new", "first_loaded", "news_uid")
    )

    def build_changes(store: Store, batch_df: DataFrame) -> list[Change]:
        unknown_df = anti_join_history(
            broadcast_or_salted_join(batch_df, rule_names, "entity_name", "left_anti"),
            known_names,
            NAME_KEY,
        )
        stored_df = semi_join_history(store.read(EARLY_MENTIONS), batch_df, NAME_KEY)
        earliest_df = materialize(
            stored_df.withColumn("is_new", F.lit(False))
            .unionByName(unknown_df.withColumn("is_new", F.lit(True)))
            .groupBy("news_uid", *NAME_KEY)
            .agg(
                F.min("first_loaded").alias("first_loaded"),
                F.every("is_new").alias("is_new"),
            )
            .withColumn("place", rank)
            .filter(F.col("place") <= min_news_count)
        )
        alert_time = F.when(
            F.col("is_new") & (F.col("place") == min_news_count), F.col("first_loaded")
        )
        alerts = earliest_df.groupBy(*NAME_KEY).agg(
            F.min("first_loaded").alias("first_seen"),
            F.max(alert_time).alias("alert_time"),
        )
        return [
            append(EARLY_MENTIONS, earliest_df.filter("is_new")),
            append(NAME_ALERTS, alerts.dropna(subset=["alert_time"])),
        ]

    mentions = (
        named_mentions(stage, "load_date")
        .withColumnRenamed("load_date", "first_loaded")
        .select(*MENTIONS.columns)
    )
    return store_batches(
        mentions, folder, NAME_ALERTS.name, build_changes, trigger_interval
    )
