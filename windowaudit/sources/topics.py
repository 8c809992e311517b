"""Topics of keyless JSON messages, backed by Kafka or, when there is no broker, by a directory.

A topic is read as *messages* with ``partition_id``, ``msg_offset``, ``appended_at`` and ``payload`` columns. By
default, a job with a new checkpoint reads it from the beginning.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from windowaudit import storage
from windowaudit.sources.files import empty_dataframe, read_json_lines


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector unchanged. The Kafka sink is at-least-once, so retries can write duplicates.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    sink_format = "kafka"

    def source_options(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**defaults, **self.options}

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def append(self, messages: DataFrame) -> None:
        """Publish the strings in the ``value`` column to the topic."""
        messages.write.format("kafka").options(**self.sink_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        options = {**self.source_options(), "startingOffsets": "earliest"}
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A JSON Lines directory with exactly-once writes. Its messages have a null partition, offset and append time."""

    path: str

    sink_format = "text"

    def sink_options(self) -> dict[str, str]:
        return {"path": self.path}

    def append(self, messages: DataFrame) -> None:
        """Append the ``value`` strings. Raises for a streaming sink directory, whose readers would not see them."""
        if storage.exists(messages.sparkSession, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream, so a batch job cannot append to it"
            )
        messages.write.mode("append").text(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if not storage.exists(spark, self.path):
            return _lines_as_messages(
                empty_dataframe(spark, StructType.fromDDL("line_text string"))
            )
        return _lines_as_messages(read_json_lines(spark, self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        return _lines_as_messages(read_json_lines(spark, self.path, streaming=True))


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )


def _lines_as_messages(lines: DataFrame) -> DataFrame:
    return lines.select(
        lit(None).cast("bigint").alias("partition_id"),
        lit(None).cast("bigint").alias("msg_offset"),
        lit(None).cast("timestamp").alias("appended_at"),
        col("line_text").alias("payload"),
    )
