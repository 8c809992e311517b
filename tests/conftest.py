import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import feeds
from windowaudit import build_session
from windowaudit.streaming.job import COUNT_ON_DISK_ENTRIES, StreamJob


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        COUNT_ON_DISK_ENTRIES: "true",
        # Use a zone far from UTC with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_feed() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_feed() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_feed(tmp_path_factory) -> str:
    return feeds.write_feed(
        tmp_path_factory.mktemp("odd_feed"), **feeds.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_feed(tmp_path_factory) -> str:
    return feeds.write_feed(tmp_path_factory.mktemp("empty_feed"))


@pytest.fixture
def job_dir(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def run_with_crash(monkeypatch):
    """Run a job that crashes after writing batch 1 but before committing it, then rerun it to completion."""
    original_for_each_batch = StreamJob.for_each_batch

    def for_each_batch_with_crash(job, name, stream, handle, **kwargs):
        def handle_then_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("staged crash")

        return original_for_each_batch(job, name, stream, handle_then_crash, **kwargs)

    def run(start_job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged crash"
        ):
            patch.setattr(StreamJob, "for_each_batch", for_each_batch_with_crash)
            start_job().wait()
        return start_job().wait()

    return run
