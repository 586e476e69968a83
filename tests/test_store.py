from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mentionmill.sources.scratch import materialize, scratch_scope, get_shared_folder
from mentionmill.sources.store import (
    ConcurrentModificationError,
    Store,
    append,
    clear,
    overwrite,
    overwrite_partitions,
)
from mentionmill.tables import Table
from tests.support import make_df, rows

COUNTS = Table("counts", dict(day="date", amount="bigint"), date_column="day")
NOTES = Table("notes", dict(note="string"))
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (11, 12, 13))


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path / "a store")
    store.commit(
        append(
            COUNTS, make_df(spark, COUNTS, [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)])
        )
    )
    return store


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(NOTES).dtypes == [("note", "string")]
    assert rows(store.read(NOTES)) == []


def test_overwrite_partitions_clears_targets_without_new_rows_and_preserves_others(
    spark, store
):
    monday_files = store.read(COUNTS, [MONDAY]).inputFiles()
    store.commit(
        overwrite_partitions(
            COUNTS, make_df(spark, COUNTS, [(TUESDAY, 20)]), [TUESDAY, WEDNESDAY]
        )
    )

    reopened = Store(spark, store.url)
    assert sorted(rows(reopened.read(COUNTS))) == [(MONDAY, 1), (TUESDAY, 20)]
    assert reopened.read(COUNTS, [MONDAY]).inputFiles() == monday_files
    superseded = [path.rpartition("/")[2] for path in reopened.superseded_paths()]
    assert superseded == ["0000000001.json", "day=2024-03-12", "day=2024-03-13"]


def test_failed_commit_leaves_tables_and_marks_unchanged(spark, store):
    failing_df = make_df(spark, COUNTS, [(MONDAY, 0)]).withColumn(
        "amount", F.raise_error("out of disk").cast("bigint")
    )
    with pytest.raises(PySparkException):
        store.commit(
            append(NOTES, make_df(spark, NOTES, [("lost",)])),
            overwrite(COUNTS, failing_df),
            marks={"done": True},
        )

    reopened = Store(spark, store.url)
    assert (
        reopened.read(COUNTS).count(),
        reopened.read(NOTES).count(),
        reopened.mark("done"),
    ) == (3, 0, None)


def test_second_concurrent_commit_fails(spark, store):
    concurrent_store = Store(spark, store.url)
    store.commit(append(NOTES, make_df(spark, NOTES, [("first",)])))
    with pytest.raises(ConcurrentModificationError):
        concurrent_store.commit(append(NOTES, make_df(spark, NOTES, [("second",)])))
    assert rows(Store(spark, store.url).read(NOTES)) == [("first",)]


def test_clear_does_not_delete_external_or_managed_files(spark, store, tmp_path):
    make_df(spark, NOTES, [("theirs",)]).write.parquet(str(tmp_path / "theirs"))
    store.attach({NOTES.name: tmp_path / "theirs"})
    appended_df = store.commit(append(NOTES, make_df(spark, NOTES, [("ours",)]))).rows(
        NOTES
    )
    assert rows(appended_df) == [("ours",)]
    assert sorted(rows(store.read(NOTES))) == [("ours",), ("theirs",)]

    files_before = set(tmp_path.rglob("*.parquet"))
    store.commit(clear(NOTES))
    assert rows(store.read(NOTES)) == []
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.exists()
    assert Path(get_shared_folder(spark).removeprefix("file:")).exists()
