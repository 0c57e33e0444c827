import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cardwarden.session import build_session
from cardwarden.sources.store import Store
from tests.awkward import write_edge_case_deliveries

# The tests run thousands of tiny stages, where code generation and memory allocation cost more
# than processing the data.
SMALL_DATA_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-Xms2g -Xmn768m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
    "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
}

# Results must not depend on the session time zone (which observes DST here) or the JVM time zone.
NON_UTC_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.defaultJavaOptions": "-Duser.timezone=Asia/Tokyo",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = (
        {"spark.sql.shuffle.partitions": "8"} | SMALL_DATA_SETTINGS | NON_UTC_SETTINGS
    )
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def compiled(spark) -> SparkSession:
    """Return a session with code generation enabled, as in production."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    return session


@pytest.fixture(scope="session")
def wide(spark) -> SparkSession:
    """Return a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which holds five days of realistic deliveries."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_deliveries(folder)
    return str(folder)
