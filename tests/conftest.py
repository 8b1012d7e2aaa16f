import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rosterlab import build_session
from rosterlab.session import MAX_BROADCAST_BYTES, MAX_TASK_ROWS, configure_session


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which whole jobs are checked",
    )
    parser.addoption(
        "--exhaustive", action="store_true", help="check every job in every scenario"
    )


@pytest.fixture(scope="session")
def data_dir(pytestconfig: pytest.Config) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--data-set")
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            # Tests run thousands of short stages, which are fastest with the JVM's C1 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data plans by disabling broadcasts and splitting small groups."""
    session = configure_session(spark.newSession())
    session.conf.set(MAX_TASK_ROWS, "20")
    session.conf.set(MAX_BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the small-data and large-data query plans."""
    return request.getfixturevalue(request.param)
