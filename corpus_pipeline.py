"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate removal, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. All stages except the last preserve the schema of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from windowaudit.llm import decontamination, jobs, mixing, near_duplicates, toxicity
from windowaudit.storage import new_job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language."""
    return toxicity.drop_toxic(docs, jobs.read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, deduplicate by ID and drop rows with a null ID."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the source weights and return the rows in mix order."""
    return mixing.apply_mix(
        docs,
        mixing.plan_mix(
            docs, mixing.assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS)
        ),
    )


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Tokenize all rows, including duplicates, into a token store in ascending ID order and return their locations.

    To train in mix order, read the order from the previous stage's output and fetch each document by its location.
    """
    return jobs.store_and_check(docs, store_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str, job_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, in the new folder ``job_dir``. The ids end up in ``job_dir/token_store``.

    Each stage writes Parquet to ``job_dir/<stage>``, which the next one reads. Null and empty texts pass the three
    filters and are stored as the end id alone, other columns are carried along untouched, and an empty table gives an
    empty result.
    """
    job_dir = job_dir or new_job_dir(spark, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"store_dir": f"{job_dir}/token_store"} if stage is store_token_ids else {}
        )
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs
