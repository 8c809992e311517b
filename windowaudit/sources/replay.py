"""Replay stored rows, unchanged, as a stream of micro-batches."""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, percentile_approx
from pyspark.sql.types import StructType

from windowaudit import storage

_ROWS_PER_FILE = 200_000


class Inbox:
    """A staging directory that receives named chunks of rows and serves as a streaming source."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = path
        self._schema = schema

    def deliver(self, df: DataFrame, name: str, rows_per_file: int = 0) -> None:
        """Write a chunk unless one with this name has already been written. Call between runs of the stream."""
        chunk_dir = f"{self._folder}/{name}"
        if not storage.exists(self._spark, f"{chunk_dir}/_delivered"):
            df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(chunk_dir)
            storage.write_text(self._spark, f"{chunk_dir}/_delivered", "")

    def stream(self, min_batches: int = 1) -> DataFrame:
        """Stream the staged rows, splitting the existing files across at least ``min_batches`` micro-batches."""
        return stream_files(self._spark, f"{self._folder}/*", self._schema, min_batches)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, min_batches: int
) -> DataFrame:
    """Stream Parquet files in at least ``min_batches`` micro-batches, provided there are enough files."""
    reader = spark.readStream.schema(schema)
    if min_batches > 1:
        files = spark.read.schema(schema).parquet(path).inputFiles()
        reader = reader.option("maxFilesPerTrigger", max(1, len(files) // min_batches))
    return reader.parquet(path)


def replay_in_batches(
    spark: SparkSession,
    path: str,
    schema: StructType,
    min_batches: int,
    staging_dir: str,
) -> DataFrame:
    """Stream a Parquet table in micro-batches. If it has too few files, first split a copy into ``staging_dir``."""
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) >= min_batches and not storage.is_file(spark, path):
        return stream_files(spark, path, schema, min_batches)
    inbox = Inbox(spark, staging_dir, schema)
    inbox.deliver(
        df,
        "table",
        rows_per_file=min(math.ceil(df.count() / min_batches), _ROWS_PER_FILE),
    )
    return inbox.stream(min_batches)


def stream_batch_numbers(
    spark: SparkSession, num_batches: int, schedule_dir: str
) -> DataFrame:
    """Stream ``num_batches`` micro-batches of one ``batch_no`` row, each backed by a small file in ``schedule_dir``."""
    for batch_no in range(num_batches):
        storage.write_text(
            spark,
            f"{schedule_dir}/{batch_no:010}",
            f"{batch_no}\n",
            modified_ms=1000 * (batch_no + 1),
        )
    lines = spark.readStream.option("maxFilesPerTrigger", 1).text(schedule_dir)
    return lines.select(col("value").cast("bigint").alias("batch_no"))


def replay_in_order(
    df: DataFrame, order_col: Column, num_batches: int, schedule_dir: str
) -> DataFrame:
    """Stream a table by ascending ``order_col`` in similarly sized micro-batches, keeping ties in the same batch.

    The table is not copied: each micro-batch scans it and selects its rows with a broadcast join on the batch number.
    The first run saves the batch boundaries in ``schedule_dir``, so a resumed stream reuses them.
    """
    spark = df.sparkSession
    boundaries_path = f"{schedule_dir}/_cuts"
    if not (
        storage.exists(spark, boundaries_path)
        and storage.read_text(spark, boundaries_path)
    ):
        quantiles = percentile_approx(
            order_col, [(i + 1) / num_batches for i in range(num_batches)], 100
        )
        storage.write_text(
            spark,
            boundaries_path,
            json.dumps(sorted(set(df.agg(quantiles).first()[0] or ()))[:-1]),
        )
    boundaries = json.loads(storage.read_text(spark, boundaries_path))
    batch_no = sum(
        ((order_col > boundary).cast("bigint") for boundary in boundaries), lit(0)
    ).alias("batch_no")
    batch_numbers = broadcast(
        stream_batch_numbers(spark, len(boundaries) + 1, schedule_dir)
    )
    return df.select("*", batch_no).join(batch_numbers, "batch_no").select(*df.columns)
