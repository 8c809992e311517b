"""A content-addressed web archive, from which WARC 1.1 records are rebuilt byte for byte.

An archive is a directory with two tables. ``headers`` has one row per record, with its exact WARC and HTTP header
bytes. ``payloads`` holds the deduplicated payloads, keyed and bucketed by SHA-256 digest, so rebuilding records
shuffles the headers without reshuffling the payload bytes. Digests are verified against a second checksum on write,
and against the stored bytes on read.

Edge cases: null html is treated as an empty payload. A null or empty url becomes ``about:blank``, and whitespace or
control characters in a url are percent-encoded. Every row gets a record, including duplicates. A null ``page_id`` sorts
last, and rows that tie for the smallest id are all responses. Empty input produces an empty archive, and other columns
are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    split_part,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from windowaudit import storage
from windowaudit.llm.rows import (
    join_group_summaries,
    find_duplicate_groups,
    text_or_empty,
)
from windowaudit.session import shuffle_partitions

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOADS_SCHEMA = "digest string, payload_bytes bigint, payload binary"
_HEADERS_SCHEMA = "page_id bigint, digest string, payload_bytes bigint, is_revisit boolean, shared boolean, head binary"
_LANES = 64


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write ``page_id, url, html`` to a new archive at ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes a
    ``response`` record and the others become ``revisit`` records that refer to it. Smaller payloads are always
    responses, but are still deduplicated in storage. ``captured_at`` is the records' WARC-Date.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        _escape_header_url(
            when(col("url") != "", col("url")).otherwise("about:blank")
        ).alias("url"),
        sha2(payload, 256).alias("digest"),
        length(payload).cast("long").alias("payload_bytes"),
        xxhash64(payload).alias("checksum"),
        payload.alias("payload"),
    )
    _build_headers(
        storage.materialize(hashed_pages.drop("payload")),
        min_revisit_bytes,
        captured_at,
    ).write.parquet(f"{path}/headers", compression="zstd")

    n_buckets = shuffle_partitions(spark)
    distinct_payloads = hashed_pages.select(
        "digest", "payload_bytes", "payload"
    ).dropDuplicates(["digest"])
    writer = distinct_payloads.write.bucketBy(n_buckets, "digest").options(
        path=f"{path}/payloads", compression="zstd"
    )
    with _temporary_table_name(spark) as table_name:
        writer.format("parquet").saveAsTable(table_name)
    # This file is written last, so it also serves as the archive's completion marker.
    storage.write_text(spark, f"{path}/buckets", str(n_buckets))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record``: the bytes of every WARC record. A missing or altered payload fails the job by name."""
    n_buckets = int(storage.read_text(spark, f"{path}/buckets"))
    location = f"{path}/payloads".replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        storage_clause = (
            f"CLUSTERED BY (digest) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({_PAYLOADS_SCHEMA}) USING parquet {storage_clause}"
        )
        payloads = spark.table(table_name)
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")
    responses = headers.filter("NOT is_revisit")
    unshared_responses = responses.filter("NOT shared").join(
        payloads.drop("payload_bytes"), "digest", "left"
    )

    # Salt the join to avoid skew: any number of responses can share a payload too small to revisit (e.g. an empty one).
    salted_responses = responses.filter("shared").withColumn(
        "lane", pmod(F.hash("page_id"), _LANES)
    )
    small_payloads = payloads.filter(
        col("payload_bytes")
        <= (salted_responses.agg(F.max("payload_bytes")).first()[0] or 0)
    )
    salted_payloads = small_payloads.select(
        "digest", "payload", explode(lit(list(range(_LANES)))).alias("lane")
    )
    joined = unshared_responses.unionByName(
        salted_responses.join(salted_payloads, ["digest", "lane"], "left").drop("lane")
    )

    integrity_error = raise_error(
        concat(lit("missing or altered payload "), col("digest"))
    )
    verified_payload = when(
        sha2("payload", 256) == col("digest"), col("payload")
    ).otherwise(integrity_error)
    terminator = lit(_BLANK_LINE)
    return joined.select(
        "page_id", concat("head", verified_payload, terminator).alias("record")
    ).union(headers.filter("is_revisit").select("page_id", concat("head", terminator)))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``record`` bytes into ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload``.

    A revisit record has an empty ``payload``, with the length and digest of the payload it refers to.
    """
    record = col("record")
    blank_line = _BLANK_LINE.decode()
    header_text = substring_index(record.cast("string"), blank_line, 2)

    def extract_header(prefix: str, section: int = 1) -> Column:
        lines = split_part("head", lit(blank_line), lit(section))
        return nullif(regexp_extract(lines, rf"\r\n{prefix}([^\r]*)", 1), lit(""))

    payload_offset = octet_length("head") + len(_BLANK_LINE)
    return records.select("record", header_text.alias("head")).select(
        extract_header("Page-ID: ").cast("long").alias("page_id"),
        extract_header("Content-Length: ", section=2)
        .cast("long")
        .alias("payload_bytes"),
        extract_header("WARC-Payload-Digest: sha256:").alias("payload_digest"),
        extract_header("WARC-Type: ").alias("record_type"),
        extract_header("Refers-To-Page-ID: ").cast("long").alias("refers_to"),
        extract_header("WARC-Target-URI: ").alias("url"),
        substring(
            record,
            payload_offset + 1,
            length(record) - payload_offset - len(_BLANK_LINE),
        ).alias("payload"),
    )


def export_warc(records: DataFrame, path: str) -> None:
    """Write rebuilt records as gzipped WARC files, one per partition, for tools that cannot read the archive format."""
    unterminated = substring("record", 1, length("record") - len(_BLANK_LINE)).cast(
        "string"
    )
    records.select(unterminated).write.text(
        path, compression="gzip", lineSep=_BLANK_LINE.decode()
    )


def _build_headers(
    pages: DataFrame, min_revisit_bytes: int, captured_at: str
) -> DataFrame:
    first_page = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    ).alias("first")
    groups = find_duplicate_groups(
        pages,
        ["digest"],
        first_page,
        (F.min("checksum") == F.max("checksum")).alias("agree"),
    )
    error_msg = concat(lit("different payloads share the digest "), col("digest"))
    pages = join_group_summaries(
        pages,
        groups.filter(assert_true("agree", error_msg).isNull()),
        ["digest"],
        "left",
    )

    has_duplicates = col("members").isNotNull()
    is_large = col("payload_bytes") >= min_revisit_bytes
    is_revisit = (
        has_duplicates & is_large & ~col("page_id").eqNullSafe(col("first.page_id"))
    )
    http_headers = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("payload_bytes"),
        },
    )
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("first.page_id", "first.url", captured_at),
        "WARC-Refers-To-Target-URI": col("first.url"),
        "WARC-Refers-To-Date": lit(captured_at),
        "Refers-To-Page-ID": col("first.page_id"),
    }
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url", captured_at),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "Page-ID": col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_headers)
        + when(is_revisit, 0).otherwise(col("payload_bytes")),
    }
    return pages.select(
        "page_id",
        "digest",
        "payload_bytes",
        is_revisit.alias("is_revisit"),
        (has_duplicates & ~is_large).alias("shared"),
        concat(_format_header_block("WARC/1.1", warc_fields), http_headers)
        .cast("binary")
        .alias("head"),
    )


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format header lines followed by a blank line. Fields with null values are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _record_id(page_id_col: str, url_col: str, captured_at: str) -> Column:
    """Build a name-based UUID, so record ids are deterministic across reruns and task retries."""
    md5_hex = md5(concat_ws(" ", page_id_col, url_col, "digest", lit(captured_at)))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_header_url(url: Column) -> Column:
    unsafe_regex = r"[\x00-\x20\x7F]"

    def escape_char(character: Column) -> Column:
        return when(
            character.rlike(unsafe_regex), concat(lit("%"), F.hex(character))
        ).otherwise(character)

    return when(
        url.rlike(unsafe_regex), array_join(transform(split(url, ""), escape_char), "")
    ).otherwise(url)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, leaving its data files intact.

    Spark stores bucketing metadata in its catalog, so the payloads must be registered there temporarily.
    """
    table_name = f"archive_payloads_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
