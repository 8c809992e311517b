"""Repair stored feeds: deduplicate events, recover rejected messages and merge backfill batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from windowaudit.functions.time import HOUR_MS, floor_to, window_start
from windowaudit.functions.verdicts import count_status
from windowaudit.functions.wire import is_complete
from windowaudit.operators.joins import prefilter_by_keys
from windowaudit.operators.offsets import MESSAGE_ID_COLS
from windowaudit.operators.parse import coerce_events, rejected_messages, valid_messages
from windowaudit.operators.reconcile import EVENT_COLS
from windowaudit.operators.windows import KEY_WINDOW_COLS, keyed_window_stats
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.batch_tables import WINDOWS_PER_SEGMENT, UpsertTable
from windowaudit.sources.files import read_parquet_or_empty, overwrite_partitions
from windowaudit.storage import materialize

_COUNTS_SCHEMA = "user_id bigint, window_start_ms bigint, count_before bigint, count_after bigint, last_batch_no bigint"
_ADDED_SCHEMA = "user_id bigint, time_ms bigint, batch_no bigint"


def deduplicate_arrivals(events: DataFrame) -> DataFrame:
    """Return the first arrival of each event, with its number of ``copies`` and its ``hour_start_ms``."""
    return (
        events.groupBy(*EVENT_COLS)
        .agg(
            F.min(struct("clock_ms", "arrival_id", "source_id")).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            *EVENT_COLS,
            "first.arrival_id",
            "first.source_id",
            "first.clock_ms",
            "copies",
        )
        .withColumn("hour_start_ms", floor_to("time_ms", HOUR_MS))
    )


def reparse_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return each distinct rejected message with its strict parsing ``error`` and its leniently parsed key and time."""
    rejected = rejected_messages(messages).select(*MESSAGE_ID_COLS, "payload", "error")
    return coerce_events(rejected, "payload").drop("status").distinct()


def recovery_effect(
    messages: DataFrame, recovered: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid count, recovered count and resulting status for each key-window with recovered events."""
    recovered_counts = keyed_window_stats(
        recovered, window_ms=rules.window_ms
    ).withColumnRenamed("event_count", "recovered")
    window = {"window_start_ms": window_start(rules.window_ms)}
    valid_counts = (
        prefilter_by_keys(
            valid_messages(messages).withColumns(window),
            recovered.withColumns(window),
            KEY_WINDOW_COLS,
        )
        .groupBy(*KEY_WINDOW_COLS)
        .agg(count_distinct(*MESSAGE_ID_COLS).alias("count_before"))
    )
    return (
        recovered_counts.join(valid_counts, KEY_WINDOW_COLS, "left")
        .select(
            *KEY_WINDOW_COLS,
            zeroifnull("count_before").alias("count_before"),
            "recovered",
        )
        .withColumn(
            "status_after",
            count_status(col("count_before") + col("recovered"), rules.expected),
        )
    )


class BackfilledCounts:
    """A stored table of distinct event counts per key and window, updated by upserting backfill batches.

    ``base_dir`` holds the table in ``counts``, the new events from each batch in ``added``, and backfill rows missing
    a key or time in ``quarantine``. Merges are idempotent: no event is counted twice, and batches that have already
    been applied are skipped.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._folder = base_dir
        self._rules = rules
        segment = floor_to("window_start_ms", WINDOWS_PER_SEGMENT * rules.window_ms)
        self.table = UpsertTable(
            spark,
            f"{base_dir}/counts",
            StructType.fromDDL(_COUNTS_SCHEMA),
            segment,
            _merge_counts,
        )

    def merge(self, logged: DataFrame, backfill: DataFrame) -> None:
        """Initialize the counts from the ``logged`` events if needed, then merge each new ``batch_no`` in order."""
        self.table.merge(
            self._one_each(logged.select(*EVENT_COLS).distinct(), batch_no=None),
            "logged",
        )
        batch_numbers = sorted(
            row.batch_no for row in backfill.select("batch_no").distinct().collect()
        )
        pending = [
            batch_no
            for batch_no in batch_numbers
            if not self.table.has_applied(batch_no)
        ]
        if not pending:
            return
        new_events = self._store_additions(logged, backfill, pending)
        for batch_no in pending:
            self.table.merge(
                self._one_each(
                    new_events.filter(col("batch_no") == batch_no), batch_no
                ),
                batch_no,
            )

    def changes(self) -> DataFrame:
        """Return the key-windows inserted or updated by backfill batches."""
        changed = self.table.read().filter(col("last_batch_no").isNotNull())
        return changed.select(
            *KEY_WINDOW_COLS,
            "count_before",
            "count_after",
            when(col("count_before") == 0, "insert")
            .otherwise("update")
            .alias("change_type"),
            "last_batch_no",
            count_status("count_after", self._rules.expected).alias("status_after"),
        )

    def _store_additions(
        self, logged: DataFrame, backfill: DataFrame, pending: list[int]
    ) -> DataFrame:
        """Write and return the new events of all pending batches together, so the large log is scanned only once."""
        is_pending = col("batch_no").isin(pending)
        added_dir = f"{self._folder}/added"
        overwrite_partitions(
            backfill.filter(is_pending & ~is_complete()),
            f"{self._folder}/quarantine",
            ["batch_no"],
        )
        complete = backfill.filter(is_pending & is_complete())
        incoming = materialize(
            complete.groupBy(*EVENT_COLS).agg(F.min("batch_no").alias("batch_no"))
        )
        merged = read_parquet_or_empty(
            self._spark, added_dir, StructType.fromDDL(_ADDED_SCHEMA)
        ).filter(~is_pending)
        existing = prefilter_by_keys(
            logged.select(*EVENT_COLS).union(merged.select(*EVENT_COLS)),
            incoming,
            EVENT_COLS,
        ).distinct()
        return overwrite_partitions(
            incoming.join(existing, EVENT_COLS, "left_anti"), added_dir, ["batch_no"]
        )

    def _one_each(self, events: DataFrame, batch_no: int | None) -> DataFrame:
        return events.select(
            "user_id",
            window_start(self._rules.window_ms),
            lit(int(batch_no is None)).alias("count_before"),
            lit(1).alias("count_after"),
            lit(batch_no).cast("bigint").alias("last_batch_no"),
        )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEY_WINDOW_COLS).agg(
        F.sum("count_before").alias("count_before"),
        F.sum("count_after").alias("count_after"),
        F.max("last_batch_no").alias("last_batch_no"),
    )
