"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lodgeflow.operators.skew import MIN_ROWS_SETTING
from lodgeflow.session import local_session, setting
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST to expose time-zone-dependent results."""
    session = local_session(
        settings={
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Run against the sample tables, then the edge-case tables with hot-key splitting forced."""
    if request.param == "awkward":
        request.getfixturevalue("split_hot_keys")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def split_hot_keys(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with setting(spark, MIN_ROWS_SETTING, "4"):
        yield


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Yield a function that counts shuffled rows containing a given field in Parquet writes."""
    exchanges = []
    original_write = DataFrameWriter.parquet

    def count_shuffled_rows(field):
        matching = [
            node for node in exchanges if f"{field}:" in node.schema().catalogString()
        ]
        return sum(
            node.metrics().apply("shuffleRecordsWritten").value() for node in matching
        )

    def collect_exchanges(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            collect_exchanges(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            collect_exchanges(node.plan())
        elif node.nodeName() == "Exchange":
            exchanges.append(node)
        for i in range(node.children().size()):
            collect_exchanges(node.children().apply(i))

    def write_with_metrics(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        collect_exchanges(plan)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield count_shuffled_rows
