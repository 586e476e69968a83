"""Test streaming jobs with multiple input batches, restarts between batches, and micro-batch replay."""

import os
import shutil
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from mentionmill.sources.store import Store
from mentionmill.streaming import bursts, counts
from mentionmill.tables import FEED_FILES, GAZETTEER, STAGE
from tests.support import make_arrow_table, parse_utc, read_export, rows

HOUR = timedelta(hours=1)


@pytest.fixture
def tables(awkward_export):
    return read_export(awkward_export)


def await_queries(queries):
    """Wait for all queries to terminate, then raise the first failure, if any."""
    failures = []
    for query in queries if isinstance(queries, list) else [queries]:
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
    if failures:
        raise failures[0]


def crash_after_commit(start_stream, table=None, occurrence=1):
    """Run a stream and inject a failure after a store commit, before Spark checkpoints the batch as complete."""
    original_commit = Store.commit
    matching_commits = []

    def commit_and_crash(store, *changes, marks=None):
        result = original_commit(store, *changes, marks=marks)
        if table is None or any(change.table == table for change in changes):
            matching_commits.append(result)
            if len(matching_commits) == occurrence:
                raise InterruptedError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Store, "commit", commit_and_crash)
        await_queries(start_stream())


def write_input_batch(input_dir, table, records):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, records),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def split_at_fractions(values, *fractions):
    return [
        values[int(a * len(values)) : int(b * len(values))]
        for a, b in pairwise((0, *fractions, 1))
    ]


def get_first_load_times(stage_rows):
    load_times = defaultdict(list)
    for _, _, uid, name, entity_type, loaded_at in stage_rows:
        if None not in (uid, name, entity_type, loaded_at):
            load_times[uid, name.upper(), entity_type].append(loaded_at)
    return {mention: min(timestamps) for mention, timestamps in load_times.items()}


@pytest.mark.parametrize("job", [bursts.track_bursts, counts.rank_sliding_periods])
def test_rows_written_per_batch_stay_constant_for_continuously_mentioned_name(
    spark, tmp_path, monkeypatch, job
):
    for day in range(20):
        timestamps = [
            parse_utc("2024-01-01") + (24 * day + hour) * HOUR for hour in range(24)
        ]
        stage_rows = [
            (ts, "AAA", uid, "Oslo", "LOC", ts)
            for ts in timestamps
            for uid in ("standing", str(ts))
        ]
        write_input_batch(tmp_path / "inbox", STAGE, stage_rows)
        os.utime(tmp_path / "inbox" / f"{day}.parquet", (day + 1, day + 1))
    original_commit, rows_written = Store.commit, []

    def counting_commit(store, *changes, marks=None):
        result = original_commit(store, *changes, marks=marks)
        folders = [
            tmp_path / "output" / folder
            for table_folders in result.folders.values()
            for folder in table_folders
        ]
        rows_written.append(
            sum(
                pq.read_metadata(file).num_rows
                for folder in folders
                for file in folder.glob("*.parquet")
            )
        )
        return result

    monkeypatch.setattr(Store, "commit", counting_commit)
    stage_df = (
        spark.readStream.schema(STAGE.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    query = job(stage_df, str(tmp_path / "output"))
    await_queries(query)
    assert (
        len(rows_written) == 20
        and len(set(rows_written[2:])) == 1
        and not query.lastProgress.stateOperators
    )
    if job is bursts.track_bursts:
        assert rows(bursts.read_bursts(spark, tmp_path / "output"), "news_count") == [
            (20 * 24 + 1,)
        ]
