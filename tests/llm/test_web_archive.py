"""Exact round-trip tests for web archives. All URLs and pages are synthetic."""

import gzip
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reeltally.llm import capture_index, queries, statements, warc_records, web_archive
from reeltally.llm.web_archive import WebArchive
from tests.llm.corpus import query_sample_table, max_task_share, table
from tests.support import collect_sorted_rows, settings

HOSTS = ["a.test", "www.a.test", "blog.a.test", "ab.test", "b.example:8080"]
PAGES = [
    (n, f"https://{HOSTS[n % 5]}/{n // 5}", f"<p>{min(n, 600)}</p>") for n in range(900)
]


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Build a multi-file archive whose index spans multiple partitions and blocks."""
    location = str(tmp_path_factory.mktemp("web") / "an archive")
    coalescing_disabled = settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with pytest.MonkeyPatch.context() as patch, coalescing_disabled:
        patch.setattr(capture_index, "BLOCK_LINES", 7)
        patch.setattr(web_archive, "FILE_BYTES", 1000)
        WebArchive.write(make_pages_df(spark, PAGES), location)
    return WebArchive.open(spark, location)


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.Example.com:443/A?z=1&b=2#top": "com,example)/a?b=2&z=1",
        "http://user@blog.example.com:8080": "com,example,blog:8080)/",
        "example.com?q": "com,example)/?q",
        "": ")/",
    }
    urls_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("url"))
    assert (
        dict(urls_df.select("url", capture_index.url_key(F.col("url"))).collect())
        == expected
    )


def test_all_pages_round_trip_including_revisits(spark, archive):
    records_df = archive.read_pages(make_pages_df(spark, PAGES))
    assert collect_sorted_rows(
        records_df.select("page_id", "url", "payload", "refers_to")
    ) == [
        (page_id, url, html.encode(), 899 if 600 <= page_id < 899 else None)
        for page_id, url, html in PAGES
    ]


def test_lookups_by_url_and_by_domain(spark, archive):
    urls_df = spark.createDataFrame(
        [("HTTP://A.test/1#x",), ("http://z.test/",), (None,)], ["url"]
    )
    assert [row[0] for row in collect_sorted_rows(archive.read_urls(urls_df))] == [5, 6]
    domains_df = spark.createDataFrame([("a.test",), ("b.example",)], ["domain"])
    page_ids = [row[0] for row in collect_sorted_rows(archive.read_domains(domains_df))]
    assert page_ids == [n for n in range(900) if n % 5 != 3]


def test_prefix_spanning_multiple_partitions_is_read_in_parallel(spark, archive):
    def search(*prefixes):
        return archive.index.search(
            spark.createDataFrame(zip(prefixes), "prefix string")
        )

    lines = [line for (line,) in collect_sorted_rows(search(""))]
    assert (
        len(lines) == len(set(lines)) == 900 and max_task_share(search("test,")) < 0.3
    )
    prefixes = ["test,a", "test,a)/1", "a", "z"]
    prefixes += [first_key.decode() for first_key, _ in archive.index.parts]
    expected = sorted(
        (line,) for prefix in prefixes for line in lines if line.startswith(prefix)
    )
    assert collect_sorted_rows(search(*prefixes)) == expected


def test_writes_standard_warc_files_and_sparse_index(archive):
    archive_dir = Path(urlparse(archive.location).path)
    files = list(archive_dir.glob("warc/*.warc.gz"))
    text = b"".join(gzip.decompress(file.read_bytes()) for file in files).decode()
    type_counts = Counter(re.findall(r"WARC/1.1\r\nWARC-Type: (\w+)", text))
    assert len(files) > 3 and type_counts == {"response": 601, "revisit": 299}
    record_ids = set(re.findall(r"WARC-Record-ID: (\S+)", text))
    assert (
        len(record_ids) == 900
        and set(re.findall(r"WARC-Refers-To: (\S+)", text)) < record_ids
    )
    num_entries = sum(
        len(file.read_bytes().splitlines()) for file in archive_dir.glob("index/*.idx")
    )
    assert 1 < len(archive.index.parts) and 900 / 7 <= num_entries < 900 / 6


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_min_revisit_bytes(spark, tmp_path):
    nested_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_text = "雾" * 3_000_000
    rows = [
        (None, None, nested_warc),
        (0, "a b\r\nX: é", nested_warc),
        (1, "", None),
        (2, "u", ""),
    ]
    rows += [(3, "u", long_text), (4, "u", long_text), (4, "u", long_text)]
    pages_df = make_pages_df(spark, rows)
    records_df = WebArchive.write(
        pages_df, str(tmp_path / "new"), min_revisit_bytes=1
    ).read_pages(pages_df)
    assert collect_sorted_rows(records_df.drop("payload_digest")) == [
        (None, "urn:page", "revisit", 0, nested_warc.encode()),
        (0, "a%20b%0D%0AX:%20é", "response", None, nested_warc.encode()),
        (1, "urn:page:1", "response", None, b""),
        (2, "u", "response", None, b""),
        (3, "u", "revisit", 4, long_text.encode()),
        *[(4, "u", "response", None, long_text.encode())] * 2,
    ]


def test_writes_empty_archive_and_rejects_overwrite(spark, tmp_path):
    archive = WebArchive.write(make_pages_df(spark, []), str(tmp_path / "new"))
    assert (
        collect_sorted_rows(archive.read_pages(make_pages_df(spark, PAGES[:1]))) == []
    )
    with pytest.raises(FileExistsError):
        WebArchive.write(make_pages_df(spark, []), str(tmp_path / "new"))


def test_rejects_corrupt_record():
    record = gzip.decompress(
        warc_records.encode(warc_records.Capture(1, "u"), b"<p>", "date")
    )
    for corrupt_record in (record.replace(b"<p>", b"<b>"), record[:-1]):
        with pytest.raises(ValueError, match="digest|whole"):
            warc_records.decode(gzip.compress(corrupt_record))


def make_warc_record(record_type, uri, block, *extra_headers):
    """Build a gzipped WARC/1.0 record with the header formatting variations a crawler might use."""
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Target-URI: <{uri}>",
        "Note: is\r\n folded",
    ]
    header = "\r\n".join([*lines, *extra_headers, f"Content-length: {len(block)}"])
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


@pytest.mark.usefixtures("as_if_large")
def test_indexes_crawler_files_in_place(spark, tmp_path):
    body = random.Random(0).randbytes(3_000_000)
    crawl_dir = tmp_path / "crawl [1]"
    digest = warc_records.compute_digest(body)
    headers = ["Content-Type: application/http", f"WARC-Payload-Digest: sha1:{digest}"]
    (crawl_dir / "day 2%").mkdir(parents=True)
    (crawl_dir / "first.warc.gz").write_bytes(
        make_warc_record("request", "http://a.test/", b"GET / HTTP/1.1\r\n\r\n")
        + make_warc_record(
            "response", "http://a.test/", b"HTTP/1.0 200 OK\n\n" + body, *headers
        )
        + make_warc_record("conversion", "http://a.test/b c", b"one\r\n\r\ntwo")
    )
    (crawl_dir / "day 2%" / "second.warc.gz").write_bytes(
        make_warc_record("revisit", "http://blog.a.test/", b"", *headers)
        + make_warc_record(
            "revisit", "http://a.test/old", b"", "WARC-Payload-Digest: sha256:00"
        )
        + make_warc_record("resource", "http://other.test/", b"other")
    )
    WebArchive.index_files(spark, str(crawl_dir), str(tmp_path / "index"))
    archive = WebArchive.open(spark, str(tmp_path / "index"), str(crawl_dir))
    records_df = archive.read_domains(spark.createDataFrame([("a.test",)], ["domain"]))
    assert collect_sorted_rows(records_df.drop("page_id", "refers_to")) == [
        ("http://a.test/", "response", digest, body),
        ("http://a.test/b c", "conversion", None, b"one\r\n\r\ntwo"),
        ("http://a.test/old", "revisit", "sha256:00", None),
        ("http://blog.a.test/", "revisit", digest, body),
    ]


def test_corrupt_file_error_includes_file_name_and_offset(spark, tmp_path):
    record = make_warc_record("resource", "http://a.test/", b"text")
    # Deliberately corrupt inputs: truncated, uncompressed, and two records in one gzip member.
    for tail in (
        record[:-3],
        b"plain text",
        gzip.compress(2 * gzip.decompress(record)),
    ):
        with pytest.raises(
            ValueError, match=f"record at byte {len(record)} is damaged"
        ):
            list(warc_records.scan_records(pa.BufferReader(record + tail)))
    (tmp_path / "cut.warc.gz").write_bytes(record[:-3])
    with pytest.raises(Exception, match="cut.warc.gz: the record at byte 0"):
        WebArchive.index_files(spark, str(tmp_path), str(tmp_path / "index"))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_sample_table(sample_dir, "pages", statements.ARCHIVE_ROUND_TRIP)
    assert (
        collect_sorted_rows(queries.archive_round_trip(spark, sample_dir)) == expected
    )
