import os
from pathlib import Path

import pytest

from lanecast.session import build_session
from lanecast.sources.topics import MessageTable
from lanecast.streaming.runner import StreamRun
from tests.awkward_tables import write_edge_case_tables
from tests.builders import MESSAGES, create_arrow_table, append_stream_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, so tune the JVM for fast JIT compilation and cheap process startup.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
            " -XX:+UseParallelGC"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # On a local filesystem, the default checkpoint file manager spawns several processes per file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a time zone with DST and a half-hour UTC offset: wall-clock results must not depend on it.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("lanecast-tests", "local[*]", overrides)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    """Return the directory of the sample tables."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with many ties, boundary values and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["tables", "awkward_tables"])
def either_tables(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that publishes messages to a topic, runs a job from its checkpoint and returns its reports."""

    def publish_and_run(job, messages, *inputs, close=False, **options):
        topic = MessageTable(
            append_stream_file(
                tmp_path / "topic", create_arrow_table(MESSAGES, messages)
            )
        )
        run_config = StreamRun(f"{tmp_path}/checkpoint", close=close)
        return job(spark, topic, *inputs, f"{tmp_path}/out", run_config, **options)

    return publish_and_run
