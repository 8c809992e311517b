"""Start, monitor and stop the streaming queries of a job."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from windowaudit import storage
from windowaudit.session import session_settings, shuffle_partitions
from windowaudit.sources.files import read_parquet_or_empty, serialize_events
from windowaudit.sources.generator import Pace
from windowaudit.sources.topics import Topic
from windowaudit.streaming.meter import ThroughputLog

_STREAMING = "org.apache.spark.sql.execution.streaming"
COUNT_ON_DISK_ENTRIES = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
# Disable disk preallocation, checkpoint changelogs rather than whole files, and skip row count tracking, which costs
# an extra lookup per write.
_ON_DISK_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    COUNT_ON_DISK_ENTRIES: "false",
}
_POLL_SECONDS = 1
_SHARDS_PER_PARTITION = 8
_BACKLOG_ROWS_PER_PARTITION = 2**22

# A query copies the session config at startup, so a job applies its overrides only while starting a query.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class RunOptions:
    """Execution options for a streaming job. They do not affect its results.

    Attributes:
        trigger_ms: the trigger interval of a job that runs until stopped. If unset, process the backlog and exit.
        on_disk_state: keep state in RocksDB, which holds far more keys than memory but takes about twice as long.
            Fixed by the job's first run.
        parallelism: the number of state partitions. Fixed by the job's first run.
        checkpoint_dir: the checkpoint location; by default inside the job directory.
        shards: the number of state shards for jobs built on ``streaming.shards``; by default eight per partition.
            Fixed by the job's first run.
    """

    trigger_ms: int | None = None
    on_disk_state: bool = True
    parallelism: int | None = None
    checkpoint_dir: str | None = None
    shards: int | None = None

    def partitions(self, spark: SparkSession) -> int:
        with _query_start_lock:
            return self.parallelism or shuffle_partitions(spark)

    def split_for(self, spark: SparkSession, backlog_rows: int) -> "RunOptions":
        """Return a copy with parallelism scaled up to bound the number of backlog rows per state partition.

        A backlog runs as a single batch, so a task aggregates all key-windows of its partition at once, closed or not.
        """
        num_partitions = self.partitions(spark)
        scale_factor = -(
            -backlog_rows // (num_partitions * _BACKLOG_ROWS_PER_PARTITION)
        )
        return replace(self, parallelism=num_partitions * max(scale_factor, 1))

    def for_pace(self, pace: Pace) -> "RunOptions":
        """Return options for a generated stream. An unbounded one has no backlog, so it runs until stopped."""
        return (
            replace(self, trigger_ms=self.trigger_ms or 0)
            if pace.slices is None
            else self
        )


DEFAULT_OPTIONS = RunOptions()


class StreamJob:
    """A group of streaming queries that share a directory for outputs, checkpoints and throughput metrics.

    Starting a job again in the same directory resumes it. A failed query stops the whole job and is not restarted.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        options: RunOptions = DEFAULT_OPTIONS,
        settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.queries: dict[str, StreamingQuery] = {}
        self.meter = ThroughputLog(spark, f"{job_dir}/meter")
        self._job_dir, self._options = job_dir, options
        self._settings = {**self._run_settings(), **(settings or {})}
        self._outputs: dict[str, Callable[[], DataFrame]] = {}

    def path(self, name: str) -> str:
        return f"{self._job_dir}/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self._options.checkpoint_dir or self.path('checkpoint')}/{name}"

    def shards(self) -> int:
        """Return the number of state shards, which is persisted on the job's first run."""
        path = self.checkpoint_path("shards")
        if not (
            storage.exists(self.spark, path) and storage.read_text(self.spark, path)
        ):
            num_shards = (
                self._options.shards
                or _SHARDS_PER_PARTITION * self._options.partitions(self.spark)
            )
            storage.write_text(self.spark, path, str(num_shards))
        return int(storage.read_text(self.spark, path))

    def append(self, name: str, rows: DataFrame) -> "StreamJob":
        """Start a query that appends ``rows`` to the Parquet output ``name`` with exactly-once semantics."""
        self.offer(
            name,
            lambda: read_parquet_or_empty(self.spark, self.path(name), rows.schema),
        )
        return self.start(
            name, rows.writeStream.format("parquet").option("path", self.path(name))
        )

    def publish(self, events: DataFrame, topic: Topic) -> "StreamJob":
        """Start a query that publishes the complete ``events`` to a topic as keyless JSON messages."""
        writer = (
            serialize_events(events)
            .writeStream.format(topic.sink_format)
            .options(**topic.sink_options())
        )
        return self.start("publish", writer)

    def for_each_batch(
        self,
        name: str,
        rows: DataFrame,
        handle: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> "StreamJob":
        """Start a query that passes each batch to ``handle``. The batch is cached, so it can be read more than once."""

        def handle_cached(batch: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution for stateful streams, but the per-batch processing is stateless.
            with session_settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ), cached(batch):
                handle(batch, batch_id)

        return self.start(
            name, rows.writeStream.outputMode(mode).foreachBatch(handle_cached)
        )

    def start(self, name: str, writer: DataStreamWriter) -> "StreamJob":
        """Start a query with any sink, using the job's checkpoint directory, trigger and state store settings."""
        interval_ms = self._options.trigger_ms
        trigger = (
            {"availableNow": True}
            if interval_ms is None
            else {"processingTime": f"{interval_ms} milliseconds"}
        )
        writer = writer.option(
            "checkpointLocation", self.checkpoint_path(name)
        ).trigger(**trigger)
        try:
            with _query_start_lock, session_settings(self.spark, self._settings):
                self.queries[name] = writer.start()
        except Exception:
            self.stop()
            raise
        return self

    def offer(self, name: str, reader: Callable[[], DataFrame]) -> "StreamJob":
        """Register the function that ``read`` uses to load the output ``name``."""
        self._outputs[name] = reader
        return self

    def read(self, name: str) -> DataFrame:
        """Read everything written to the output ``name`` so far, including by previous runs."""
        return self._outputs[name]()

    def wait(self) -> "StreamJob":
        """Block and record metrics until the job ends or is stopped. If a query fails, stop the rest and raise."""
        try:
            while True:
                active_queries = [
                    query for query in self.queries.values() if query.isActive
                ]
                for query in self.queries.values():
                    self.meter.record(query)
                    if exc := query.exception():
                        raise exc
                if not active_queries:
                    return self
                active_queries[0].awaitTermination(_POLL_SECONDS)
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def _run_settings(self) -> dict[str, str]:
        provider = (
            "RocksDBStateStoreProvider"
            if self._options.on_disk_state
            else "HDFSBackedStateStoreProvider"
        )
        settings = {
            "spark.sql.shuffle.partitions": str(self._options.partitions(self.spark)),
            "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.{provider}",
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
            "spark.sql.streaming.multipleWatermarkPolicy": "min",
            # A cached batch is only read two or three times, so compression is not worth the cost.
            "spark.sql.inMemoryColumnarStorage.compressed": "false",
        }
        defaults = dict(_ON_DISK_DEFAULTS)
        if storage.is_posix_path(self.spark, self.checkpoint_path("")):
            # A plain rename is atomic on POSIX filesystems, and the default manager forks processes for every file.
            manager = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
            defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager
        with _query_start_lock:
            return settings | {
                name: self.spark.conf.get(name, value)
                for name, value in defaults.items()
            }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
