import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from riverloom.runtime import build_session
from tests.support.jts import Jts
from tests.support.worlds import write_edge_case_dataset, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="Tables on which to check every job: 'built' (small and full of flaws), 'empty', or a sample folder.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables") or ["built", "sf0.001"]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        # The tests run thousands of short plans once each, so the optimizing JIT compiler would only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def jts(spark):
    return Jts(spark)


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_world(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd-world"))


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param == "built":
        return request.getfixturevalue("odd_world")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty-world"))
    return str(request.getfixturevalue("sample_root") / request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Force shuffle joins, as if every table were too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the physical plan and row count of every DataFrame checkpointed during the test."""
    df_class, recorded = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        recorded.append(
            SimpleNamespace(
                plan=df._jdf.queryExecution().sparkPlan().toString(),
                rows=checkpointed_df.count(),
            )
        )
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return recorded


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
