"""Helpers for comparing results and building test streams."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.feeds import make_arrivals, make_arrow_table
from windowaudit.sources.tables import SCHEMAS
from windowaudit.streaming.job import StreamJob


def connect(data_dir: str):
    """Open an in-process DuckDB connection with the feed tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` and the SQL query have the same ordered columns and the same multiset of rows."""
    connection = connect(data_dir)
    connection.register("found", result.toArrow())
    connection.execute(f"CREATE TEMP TABLE stated AS {sql}")
    assert result.columns == [
        column[0] for column in connection.sql("DESCRIBE stated").fetchall()
    ]
    expr_templates = {"double": 'round("{}", 8)', "timestamp": 'epoch_us("{}")'}
    columns = ", ".join(
        expr_templates.get(dtype, '"{}"').format(name) for name, dtype in result.dtypes
    )
    actual = Counter(connection.sql(f"SELECT {columns} FROM found").fetchall())
    expected = Counter(connection.sql(f"SELECT {columns} FROM stated").fetchall())
    assert (actual - expected, expected - actual) == ({}, {})


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    collected = map(tuple, (result.select(*columns) if columns else result).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def table(spark: SparkSession, table_name: str, records: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, records))


def events(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Build an ``event_arrivals`` DataFrame from ``(user_id, time_ms)`` pairs."""
    return table(spark, "event_arrivals", make_arrivals(records))


def held_values(job: StreamJob, query_name: str) -> list[int]:
    """Return the state of all shards in a query's latest checkpoint, flattened row by row."""
    state_df = job.spark.read.format("statestore").load(job.checkpoint_path(query_name))
    return np.frombuffer(
        b"".join(row[0] for row in state_df.select("value.groupState.rows").collect()),
        "<i8",
    ).tolist()


class Script:
    """A file-based test stream for a feed table. Each ``add`` call appends one micro-batch."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, table_name: str = "event_arrivals"
    ):
        self._spark = spark
        self._folder = base_dir / table_name
        self._name = table_name
        self._folder.mkdir()
        self._batches = self._rows = 0

    def add(self, *records: tuple) -> "Script":
        self._batches += 1
        self._rows += len(records)
        path = self._folder / f"{self._batches}.parquet"
        pq.write_table(make_arrow_table(self._name, list(records)), path)
        os.utime(path, (self._batches, self._batches))
        return self

    def add_events(self, *records: tuple) -> "Script":
        return self.add(*make_arrivals(list(records), first_id=self._rows))

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(SCHEMAS[self._name]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self._folder))
