import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from mentionmill.operators.partitioning import BROADCAST_LIMIT_SETTING
from mentionmill.session import create_local_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_export


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # The suite runs thousands of tiny jobs; these settings reduce per-job overhead.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return create_local_session(cores=4, settings=settings)


@pytest.fixture(scope="session")
def sample_exports() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample exports sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(sample_exports) -> str:
    return str(sample_exports / "sf0.001")


@pytest.fixture(scope="session")
def medium_export(sample_exports) -> str:
    return str(sample_exports / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["small_export", "awkward_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    settings = BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold"
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield
    for setting in settings:
        spark.conf.unset(setting)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Provide a function that returns the physical plans of all Parquet writes since its last call."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out
