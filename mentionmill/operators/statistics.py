"""The statistics mart: daily, weekly and monthly totals and dense ranks per source and type.

An entity with no mentions on a given day still counts toward that day's weekly and monthly rankings.
Exploding each daily count over 31 days would handle this but produce 31 times the rows, and
ranking them would sort a large source's entire day in one task. Instead:

* a rolling total changes only when a count enters or leaves its window, so one pass over a series'
  sorted counts yields every total along with the date interval for which it is valid;
* a dense rank depends only on the distinct totals. N mentions produce at most sqrt(2N) distinct
  totals, so only those are ranked, and each row looks up its rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionmill.functions.dates import DateRange
from mentionmill.operators.partitioning import (
    fits_broadcast,
    salted_join,
    estimate_partition_count,
    get_partition_count,
)
from mentionmill.sources.scratch import materialize

# Lookback of each rolling window in days. The window also includes the date itself.
WEEK_LOOKBACK = 7
MONTH_LOOKBACK = 30
LOOKBACKS = {"daily": 0, "weekly": WEEK_LOOKBACK, "monthly": MONTH_LOOKBACK}

RANKING_KEY = ["news_src_id", "entity_type_id"]
SERIES_KEY = ["entity_id", *RANKING_KEY]
MEASURES = [
    f"{period}_{measure}" for period in LOOKBACKS for measure in ("qnt", "rank")
]

# Number of rows a task buffers before aggregating the complete series among them.
SUM_BATCH_SIZE = 100_000
# All series share one day axis. Each gets a range of this length, centered on the Unix epoch.
_SERIES_STRIDE = 2**33
_EPOCH = date(1970, 1, 1)
_TOTAL_COLUMNS = [
    "day",
    *(f"{period}_qnt" for period in LOOKBACKS),
    "lookback",
    "total",
    "days",
]


def _codes(*columns: pa.Array | np.ndarray) -> np.ndarray:
    """Encode each row as an integer so that equal rows share a code. Null is treated as a regular value."""
    encoded = [
        pa.array(column).dictionary_encode(null_encoding="encode") for column in columns
    ]
    cardinalities = [max(len(column.dictionary), 1) for column in encoded]
    return np.ravel_multi_index(
        [column.indices.to_numpy() for column in encoded], cardinalities
    )


def _find_run_starts(codes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(codes, prepend=-1))


def _find_series_starts(counts: pa.RecordBatch) -> np.ndarray:
    return _find_run_starts(_codes(*counts.select(SERIES_KEY).columns))


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted counts so that no series spans batches. Series length is bounded by the number of dates."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= SUM_BATCH_SIZE:
            (counts,) = pa.Table.from_batches(buffer).combine_chunks().to_batches()
            if last_start := _find_series_starts(counts)[-1]:
                yield counts.slice(0, last_start)
            buffer = [counts.slice(last_start)]
    if sum(map(len, buffer)):
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _build_totals_batch(
    series_keys: pa.RecordBatch, **values: np.ndarray
) -> pa.RecordBatch:
    columns = [
        pa.array(values.get(name, pa.nulls(len(series_keys), pa.int64())))
        for name in _TOTAL_COLUMNS
    ]
    return pa.record_batch(
        [*series_keys.columns, *columns], [*SERIES_KEY, *_TOTAL_COLUMNS]
    )


def _sum_series(
    counts: pa.RecordBatch, first_day: int, last_day: int
) -> Iterator[pa.RecordBatch]:
    series_keys = counts.select(SERIES_KEY)
    series_starts = _find_series_starts(counts)
    ranking_codes = _codes(*counts.select(RANKING_KEY).take(series_starts).columns)
    day, count = (
        counts[column].to_numpy().astype(np.int64) for column in ("day", "mention_qnt")
    )
    positions = (
        np.repeat(
            np.arange(len(series_starts)), np.diff(series_starts, append=len(day))
        )
        * _SERIES_STRIDE
        + _SERIES_STRIDE // 2
        + day
    )
    prefix_sums = np.concatenate([[0], np.cumsum(count)])

    def rolling_sum(window_ends: np.ndarray, lookback: int) -> np.ndarray:
        return (
            prefix_sums[np.searchsorted(positions, window_ends, "right")]
            - prefix_sums[np.searchsorted(positions, window_ends - lookback)]
        )

    mention_idx = np.flatnonzero((day >= first_day) & (count > 0))
    totals = {
        f"{period}_qnt": rolling_sum(positions[mention_idx], lookback)
        for period, lookback in LOOKBACKS.items()
    }
    yield _build_totals_batch(
        series_keys.take(mention_idx), day=day[mention_idx], **totals
    )

    for lookback in LOOKBACKS.values():
        change_points = np.sort(
            np.concatenate([positions, positions + lookback + 1]), kind="stable"
        )
        start_day = np.clip(
            change_points % _SERIES_STRIDE - _SERIES_STRIDE // 2,
            first_day,
            last_day + 1,
        )
        total = rolling_sum(change_points[:-1], lookback)
        duration = np.diff(start_day)
        interval_idx = np.flatnonzero((total > 0) & (duration > 0))
        series_idx = change_points[interval_idx] // _SERIES_STRIDE
        total = total[interval_idx]
        offset = start_day[interval_idx] % 32
        block_start = start_day[interval_idx] - offset
        day_mask = ((1 << duration[interval_idx]) - 1) << offset

        group_codes = _codes(ranking_codes[series_idx], block_start, total)
        sort_order = np.argsort(group_codes)
        run_starts = _find_run_starts(group_codes[sort_order])
        first_idx = sort_order[run_starts]
        yield _build_totals_batch(
            series_keys.take(series_starts[series_idx[first_idx]]),
            day=block_start[first_idx],
            lookback=np.full(len(first_idx), lookback),
            total=total[first_idx],
            days=np.bitwise_or.reduceat(day_mask[sort_order], run_starts),
        )


def _sum_partition(
    batches: Iterator[pa.RecordBatch], dates: DateRange | None
) -> Iterator[pa.RecordBatch]:
    bounds = (
        (-_SERIES_STRIDE, _SERIES_STRIDE)
        if dates is None
        else ((dates.start - _EPOCH).days, (dates.end - _EPOCH).days)
    )
    for counts in _rebatch_by_series(batches):
        yield from filter(len, _sum_series(counts, *bounds))


def _compute_rolling_totals(daily: DataFrame, dates: DateRange | None) -> DataFrame:
    """Return rolling totals for each daily count, plus ``lookback`` rows recording when each ``total`` occurs.

    A total's validity interval, at most 31 days, is encoded in the ``days`` bitmask relative to ``day``, the start of
    a 32-day block. Masks for the same total are ORed within the task, so days without mentions need no rows of their own.
    """
    counts = daily.select(
        *SERIES_KEY, F.unix_date("news_date").alias("day"), "mention_qnt"
    )
    by_series = counts.dropna(subset=["day", "mention_qnt"]).repartition(
        estimate_partition_count(daily), *SERIES_KEY
    )
    schema = daily.selectExpr(
        *SERIES_KEY, *(f"CAST(NULL AS BIGINT) AS {name}" for name in _TOTAL_COLUMNS)
    ).schema
    return by_series.sortWithinPartitions(*SERIES_KEY, "day").mapInArrow(
        partial(_sum_partition, dates=dates), schema
    )


def _collect_totals_by_day(totals: DataFrame) -> DataFrame:
    """Collect each period's distinct totals in ascending order, per day, source and type."""
    exploded_totals = (
        totals.filter(F.col("lookback").isNotNull())
        .withColumn("block", F.date_from_unix_date("day"))
        .groupBy(*RANKING_KEY, "block", "lookback", "total")
        .agg(F.bit_or("days").alias("days"))
        .repartition(get_partition_count(totals), *RANKING_KEY)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(62))))
        .filter(F.bit_get("days", "offset") == 1)
    )
    return exploded_totals.groupBy(
        F.date_add("block", "offset").alias("actual_date"), *RANKING_KEY
    ).agg(
        *(
            F.sort_array(
                F.collect_set(F.when(F.col("lookback") == lookback, F.col("total")))
            ).alias(f"{period}_totals")
            for period, lookback in LOOKBACKS.items()
        )
    )


def _with_rankings(mentions: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each row to its ranking group's distinct totals. The join tolerates skewed groups and avoids a sort."""
    join_keys = ["actual_date", *RANKING_KEY]
    if fits_broadcast(rankings):
        return mentions.join(F.broadcast(rankings), join_keys)
    return salted_join(
        mentions,
        rankings.hint("shuffle_hash"),
        join_keys,
        tasks=estimate_partition_count(mentions),
    )


def compute_mention_statistics(
    daily: DataFrame, dates: DateRange | None = None
) -> DataFrame:
    """Compute rolling totals and dense ranks for each daily mart row, optionally limited to ``dates``."""
    if dates is not None:
        daily = daily.filter(dates.widened(before=MONTH_LOOKBACK).covers("news_date"))
    totals = materialize(_compute_rolling_totals(daily, dates))
    mentions = totals.filter(F.col("daily_qnt") > 0).withColumn(
        "actual_date", F.date_from_unix_date("day")
    )
    joined = _with_rankings(
        mentions.drop("day", "lookback", "total", "days"),
        materialize(_collect_totals_by_day(totals)),
    )
    # Ascending order keeps the linear search short: a total of n is among the first n distinct totals.
    ranks = {
        f"{period}_rank": (
            F.size(f"{period}_totals")
            - F.array_position(f"{period}_totals", F.col(f"{period}_qnt"))
            + 1
        )
        for period in LOOKBACKS
    }
    ranked = joined.withColumns(
        {name: rank.cast("int") for name, rank in ranks.items()}
    )
    return ranked.select("actual_date", *SERIES_KEY, *MEASURES)


def compute_rank_changes(statistics: DataFrame) -> DataFrame:
    """Return rows whose weekly or monthly rank changed from the previous day. A positive climb is a better rank."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("actual_date")
    rank_deltas = statistics.select(
        "actual_date",
        *SERIES_KEY,
        "weekly_rank",
        (F.lag("weekly_rank").over(series_window) - F.col("weekly_rank")).alias(
            "weekly_climb"
        ),
        "monthly_rank",
        (F.lag("monthly_rank").over(series_window) - F.col("monthly_rank")).alias(
            "monthly_climb"
        ),
        F.datediff("actual_date", F.lag("actual_date").over(series_window)).alias(
            "days_since"
        ),
    )
    return rank_deltas.filter(
        "days_since = 1 AND (weekly_climb != 0 OR monthly_climb != 0)"
    ).drop("days_since")
