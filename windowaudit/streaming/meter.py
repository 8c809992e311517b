"""Collect a stream's throughput metrics (rows, bytes and rates) without modifying its data."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from windowaudit import storage
from windowaudit.functions.time import integer_divide
from windowaudit.operators.throughput import EVENT_BYTES, GIB, MIB
from windowaudit.sources.files import empty_dataframe

log = logging.getLogger(__name__)

_OBSERVATION_NAME = "meter"
_METRICS_SCHEMA = (
    "batch_id bigint, started_at string, elapsed_ms bigint, rows bigint, bytes bigint, "
    "rows_per_s double, mib_per_s double, run_rows bigint, run_bytes bigint, late_groups bigint"
)


def observe_throughput(
    rows: DataFrame, row_bytes: int | Column = EVENT_BYTES
) -> DataFrame:
    """Attach row and byte count metrics to ``rows``. A job that writes the result records them once per batch."""
    total_bytes = zeroifnull(F.sum(lit(row_bytes)))
    return rows.observe(
        _OBSERVATION_NAME, count("*").alias("rows"), total_bytes.alias("bytes")
    )


class ThroughputLog:
    """Records a stream's throughput metrics as a log line and a small JSON file per non-empty batch."""

    def __init__(self, spark: SparkSession, metrics_dir: str):
        self._spark, self._folder = spark, metrics_dir
        self._last_report: dict[str, str] = {}
        self._run_rows = self._run_bytes = 0

    def record(self, query: StreamingQuery) -> None:
        """Record throughput for batches completed since the last call, and log their other observed metrics."""
        latest = query.lastProgress
        last_timestamp = self._last_report.get(query.id, "")
        if latest is None or latest.timestamp <= last_timestamp:
            return
        for progress in query.recentProgress:
            if progress.timestamp > last_timestamp:
                self._last_report[query.id] = progress.timestamp
                self._write_reading(progress)
                for name, metrics in progress.observedMetrics.items():
                    if name != _OBSERVATION_NAME and any(metrics):
                        log.info(
                            "%s in batch %d: %s",
                            name,
                            progress.batchId,
                            metrics.asDict(),
                        )

    def readings(self) -> DataFrame:
        """Return all recorded batch metrics. ``run_rows`` and ``run_bytes`` are cumulative within each run.

        ``late_groups`` measures the data dropped by the watermark. Spark partially aggregates rows per task, key and
        window before dropping them, so it counts partial aggregates. It is 0 if and only if no row was dropped.
        """
        if not storage.exists(self._spark, self._folder):
            return empty_dataframe(self._spark, StructType.fromDDL(_METRICS_SCHEMA))
        return self._spark.read.schema(_METRICS_SCHEMA).json(self._folder)

    def totals(self) -> DataFrame:
        """Return one row with the total volume of all recorded batches and the mean rates over their duration."""
        total_rows = zeroifnull(F.sum("rows"))
        total_bytes = zeroifnull(F.sum("bytes"))
        seconds = F.sum("elapsed_ms") / 1000
        return self.readings().agg(
            total_rows.alias("total_rows"),
            total_bytes.alias("total_bytes"),
            integer_divide(total_bytes, GIB).alias("total_gib"),
            try_divide(total_rows, seconds).alias("rows_per_s"),
            (try_divide(total_bytes, seconds) / MIB).alias("mib_per_s"),
        )

    def _write_reading(self, progress: StreamingQueryProgress) -> None:
        metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
        if not metrics or not metrics["rows"]:
            return
        self._run_rows += metrics["rows"]
        self._run_bytes += metrics["bytes"]
        elapsed_ms = progress.batchDuration
        late_groups = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if late_groups:
            log.warning(
                "batch %d dropped rows of %d key-windows that had closed",
                progress.batchId,
                late_groups,
            )
        metrics_json = json.dumps(
            {
                "batch_id": progress.batchId,
                "started_at": progress.timestamp,
                "elapsed_ms": elapsed_ms,
                "rows": metrics["rows"],
                "bytes": metrics["bytes"],
                "rows_per_s": (
                    metrics["rows"] * 1000 / elapsed_ms if elapsed_ms else None
                ),
                "mib_per_s": (
                    metrics["bytes"] * 1000 / elapsed_ms / MIB if elapsed_ms else None
                ),
                "run_rows": self._run_rows,
                "run_bytes": self._run_bytes,
                "late_groups": late_groups,
            }
        )
        log.info("meter reading %s", metrics_json)
        storage.write_text(
            self._spark,
            f"{self._folder}/batch-{progress.batchId}.json",
            metrics_json + "\n",
        )
