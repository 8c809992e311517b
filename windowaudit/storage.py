"""File system helpers for shared storage, and intermediate tables that survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_NAME = f"scratch-{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="windowaudit-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """Return a unique job directory path on shared storage."""
    return f"{shared_dir(spark)}/windowaudit/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table on shared storage and read it back, so it is computed only once.

    The table survives executor loss. Its size is also known, so Spark broadcasts it in a join only if it is
    below ``spark.sql.autoBroadcastJoinThreshold``. This process's scratch tables are deleted on exit.
    """
    spark = df.sparkSession
    scratch_dir = f"{shared_dir(spark)}/windowaudit/{_SCRATCH_NAME}"
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    fs, hadoop_path = _resolve(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage.

    This is faster than ``materialize`` for small results, but does not give Spark their actual size.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_posix_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a POSIX file system rather than HDFS or an object store."""
    fs, _ = _resolve(spark, path)
    return fs.getUri().getScheme() == "file"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names directly under ``path``, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file, such as a settings file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, modified_ms: int | None = None
) -> None:
    """Write a small control file, such as a marker. File streams read files in ``modified_ms`` order."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if modified_ms is not None:
        fs.setTimes(hadoop_path, modified_ms, -1)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
