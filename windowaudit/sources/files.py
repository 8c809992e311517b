"""Readers and writers for JSON Lines files, CSV reports and Parquet tables."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from windowaudit import storage
from windowaudit.functions.wire import is_complete, serialize_event

# Split lines on LF only. JSON treats CR as whitespace, so files with CRLF endings still parse correctly.
_LINE_BREAK = "\n"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_json_lines(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read a dump directory as ``file_name`` and ``line_text`` rows. A stream reads each new file once."""
    lines = (spark.readStream if streaming else spark.read).text(
        path, lineSep=_LINE_BREAK
    )
    return lines.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line_text")
    )


def serialize_events(events: DataFrame) -> DataFrame:
    """Serialize complete events as keyless JSON messages in a ``value`` column, for text and Kafka sinks."""
    return events.filter(is_complete()).select(serialize_event().alias("value"))


def write_json_lines(events: DataFrame, path: str) -> None:
    """Export complete events as UTF-8 JSON Lines, overwriting any previous export."""
    _safe_overwrite_writer(serialize_events(events), path).text(
        path, lineSep=_LINE_BREAK
    )


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a CSV report with a header, overwriting any previous report, and read it back."""
    _safe_overwrite_writer(df, path).options(**_CSV_OPTIONS).csv(path)
    # Unquoted empty fields are always null; overriding nullValue keeps quoted empty strings from becoming null too.
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_CSV_OPTIONS, mode="FAILFAST", nullValue="\0")
        .csv(path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous table, and read it back."""
    _safe_overwrite_writer(df, path).parquet(path)
    return read_parquet_or_empty(df.sparkSession, path, df.schema)


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table.

    The data is not repartitioned by the partition columns first because of skew: one hour may hold most of a log.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).parquet(path)
    return read_parquet_or_empty(df.sparkSession, path, df.schema)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table in ``schema`` column order, or return an empty DataFrame if ``path`` does not exist."""
    if storage.exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return empty_dataframe(spark, schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` exists and was not written by this library.

    A sibling marker file identifies each output. It is written first, so even a partial output can be overwritten.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent, f"_{name}.output")
    if not storage.exists(df.sparkSession, marker_path):
        if storage.exists(df.sparkSession, path):
            raise ValueError(
                f"{path} exists and is not an earlier output, so it will not be replaced"
            )
        storage.write_text(df.sparkSession, marker_path, "")
    return df.write.mode("overwrite")
