import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import rows
from windowaudit.llm.jobs import archive_pages
from windowaudit.llm.warc import export_warc, parse_records, read_records, write_archive
from windowaudit.session import session_settings

# Synthetic page data.
URL = "http://site.invalid/"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 7\r\nPage-ID: 0\r\n\r\n" * 3


def make_pages_df(spark, pages):
    return with_conflicting_columns(
        make_df(spark, pages, page_id="int64", url="string", html="string")
    )


def build_expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        "revisit" if refers_to else "response",
        refers_to,
    )


def split_records(content):
    """An independent reader, which follows Content-Length as the standard prescribes."""
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, rest[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        yield fields, rest[:length].partition(b"\r\n\r\n")[2], content[
            : len(header) + length + 8
        ]
        content = rest[length + 4 :]


def test_records_round_trip_with_deduplicated_payloads(spark, job_dir):
    duplicates = [
        (22, WARC_LIKE_PAYLOAD, 21),
        (21, WARC_LIKE_PAYLOAD, None),
        (None, WARC_LIKE_PAYLOAD, 21),
        (31, "é" * 50, 30),
        (30, "é" * 50, None),
    ]
    duplicates += [
        (40, "x" * 99, None),
        (41, "x" * 99, None),
        (50, "y" * 10**6, None),
        (50, "y" * 10**6, None),
    ]
    pages = [
        (page_id, html, None) for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ] + duplicates
    urls = {0: None, 1: f"{URL}a b\r\nWARC-Type: revisit", 2: ""}
    write_archive(
        make_pages_df(
            spark,
            [(page_id, urls.get(page_id, URL), html) for page_id, html, _ in pages],
        ),
        job_dir,
    )
    assert spark.read.parquet(f"{job_dir}/payloads").count() == len(
        {html or "" for _, html, _ in pages}
    )

    records_df = read_records(spark, job_dir)
    parsed = parse_records(records_df).collect()
    expected = [
        (*build_expected_record(*page), b"" if page[2] else (page[1] or "").encode())
        for page in pages
    ]
    assert Counter((*row[:5], row.payload) for row in parsed) == Counter(expected)
    assert {row.url for row in parsed} == {
        URL,
        "about:blank",
        f"{URL}a%20b%0D%0AWARC-Type:%20revisit",
    }

    export_warc(records_df, f"{job_dir}/warc")
    files = Path(job_dir, "warc").glob("part-*")
    exported = list(
        split_records(b"".join(gzip.decompress(file.read_bytes()) for file in files))
    )
    assert Counter(record for *_, record in exported) == Counter(
        row.record for row in records_df.collect()
    )
    payloads = {fields["WARC-Record-ID"]: payload for fields, payload, _ in exported}
    for fields, payload, _ in exported:
        resolved_payload = payloads.get(fields.get("WARC-Refers-To"), payload)
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(resolved_payload).hexdigest()}"
        )
    assert spark.catalog.listTables(pattern="archive_*") == []


def test_read_uses_bucketed_scan_and_reports_corrupt_payload_digest(spark, job_dir):
    write_archive(make_pages_df(spark, [(1, URL, "genuine")]), job_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "Bucketed: true"
            in read_records(spark, job_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    # Deliberately corrupt the stored payload.
    (file,) = Path(job_dir, "payloads").glob("part-*")
    corrupted_table = pq.read_table(file).set_column(
        2, "payload", pa.array([b"forged!"])
    )
    pq.write_table(
        corrupted_table, file.with_name(file.name.replace("part-", "part-9"))
    )
    with pytest.raises(
        SparkRuntimeException,
        match=f"altered payload {hashlib.sha256(b'genuine').hexdigest()}",
    ):
        parse_records(read_records(spark, job_dir)).drop("payload").collect()


def test_empty_table(spark, job_dir):
    write_archive(make_pages_df(spark, []), job_dir)
    assert rows(parse_records(read_records(spark, job_dir))) == []


def test_archive_job_returns_metadata_for_every_page(spark, small_feed):
    expected = [
        build_expected_record(*page)
        for page in sorted(read_table_rows(small_feed, "pages", "page_id", "html"))
    ]
    assert rows(archive_pages(spark, small_feed).drop("url")) == expected
