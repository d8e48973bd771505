"""Shared fixtures: Spark sessions, the input tables and a small shop dataset full of edge cases."""

import os
from pathlib import Path

import pytest

from tests.awkward_shop import awkward_feeds
from tests.feed_files import write_feeds
from tillstream.session import MAX_BROADCAST_KEYS, MAX_GROUP_ROWS, build_session
from tillstream.streaming.runtime import Job

# The tests run thousands of tiny jobs, so planning, compilation and _SUCCESS files cost more than processing the data.
_SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("tillstream-tests", "local[*]", _SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a non-UTC session that forces the large-data code paths: skewed groups are split and nothing is broadcast."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "30")
    session.conf.set(MAX_BROADCAST_KEYS, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory containing the input tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def job(spark, tmp_path) -> Job:
    """Return a job with fresh temporary directories and empty input feeds."""
    return Job(
        spark,
        write_feeds(tmp_path / "input"),
        f"{tmp_path}/output",
        f"{tmp_path}/state",
    )


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write the edge-case shop feeds and return their location."""
    return write_feeds(tmp_path_factory.mktemp("awkward"), **awkward_feeds())
