"""Sketch-based approximations of metrics that are expensive to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionmill.analytics.trends import dated_links
from mentionmill.functions.dates import DateRange
from mentionmill.operators.conform import with_entity_key
from mentionmill.operators.statistics import LOOKBACKS, MONTH_LOOKBACK
from mentionmill.tables import Table

ENTITY_SKETCHES = Table(
    "entity_sketches",
    dict(news_date="date", news_src_id="string", link_count="bigint", sketch="binary"),
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14
# Number of intermediate tasks that merge per-partition sketches before the final merge.
MERGE_TASKS = 64
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def entity_sketches(news: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the link count and a HyperLogLog sketch of entity ids per date and source."""
    agg_exprs = F.count("*").alias("link_count"), F.hll_sketch_agg(
        "entity_id", REGISTER_BITS
    ).alias("sketch")
    return dated_links(news, links).groupBy("news_date", "news_src_id").agg(*agg_exprs)


def distinct_entities_between(sketches: DataFrame, dates: DateRange) -> DataFrame:
    """Estimate the distinct entity count per source over a date range."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("entities")
    return (
        sketches.filter(dates.covers("news_date")).groupBy("news_src_id").agg(estimate)
    )


def trailing_distinct_entities(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and trailing-month distinct entity counts per date and source."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(MONTH_LOOKBACK)))
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") <= lookback, F.col("sketch")))
        ).alias(f"{period}_entities")
        for period, lookback in LOOKBACKS.items()
    )
    return (
        exploded.groupBy(
            F.date_add("news_date", "age").alias("actual_date"), "news_src_id"
        )
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("link_count"))).alias("link_count"),
            *estimates,
        )
        .filter(F.col("link_count").isNotNull())
    )


def frequent_names(stage: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all (name, type) pairs with at least ``share`` of the staging rows, and none below half that share.

    Only frequent-items sketches are shuffled, not the names. With m counters, the sketch's error is
    less than 3.5 / m of the row count; m is chosen to keep that below ``share / 8``.
    """
    num_counters = math.ceil(28 / share)
    top_k = math.ceil(2 / share)
    names = with_entity_key(stage.select("entity_nm", "entity_type").dropna())
    # The sketch takes a single string, so prefix the type's length to split type and name again later.
    packed = F.concat_ws(
        ":",
        F.length("entity_type_id").cast("string"),
        F.concat("entity_type_id", "entity_name"),
    )
    partial_sketches = (
        names.select(
            packed.alias("pair"),
            (F.spark_partition_id() % MERGE_TASKS).alias("merge_task"),
        )
        .groupBy("merge_task")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {num_counters})").alias("summary"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant to handle empty input: Spark cannot combine zero sketches.
    top_items = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    frequent = top_items.select(F.inline("top"), "total_rows").filter(
        F.col("count") >= 0.75 * share * F.col("total_rows")
    )
    type_length, type_and_name = (F.split("item", ":", 2)[i] for i in (0, 1))
    unpacked = F.substr(type_and_name, type_length.cast("int") + 1), F.left(
        type_and_name, type_length.cast("int")
    )
    return frequent.select(*unpacked, "count", "total_rows").toDF(
        "entity_name", "entity_type", "estimated_rows", "total_rows"
    )


def load_delays(stage: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 latency from publication to staging per source, in seconds."""
    delay_micros = F.unix_micros(F.min("load_date")) - F.unix_micros(
        F.min("news_datetime")
    )
    item_delays = (
        stage.dropna(subset=["news_datetime", "news_src", "news_uid", "load_date"])
        .groupBy("news_src", "news_uid")
        .agg(F.unix_seconds(F.timestamp_micros(delay_micros)).alias("delay"))
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return item_delays.groupBy("news_src").agg(
        F.count("*").alias("item_count"),
        *(
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )
