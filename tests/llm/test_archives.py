"""Web archives: what is written comes back, through the index and from files of other writers."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from ledgerline.llm.archives import index_archives, read_records, write_archives

SCHEMA = "page_id long, url string, html string, original long, digest string"
LONG, OTHER = "<p>ä" * 400, "<b>" * 400


def made_pages() -> list[tuple]:
    return [(1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (9, "http://b.example/?q=a b\r\nX: 1", LONG),
            (3, None, None), (4, "", ""), (5, "http://a.example/5", "short"), (6, "http://a.example/6", "short"),
            (7, "http://a.example/7", OTHER), (7, "http://a.example/7", OTHER), (8, "http://a.example/8", "\r\n\r\nWARC/1.1\r\n" * 9),
            (10, "http://a.example/10", "x" * 3_000_000), (None, "http://a.example/n", OTHER), (-5, "http://a.example/m", OTHER)]


def write(spark, folder) -> tuple:
    pages = spark.createDataFrame([(*page, None, "clash") for page in made_pages()], SCHEMA).repartition(3)
    return pages, write_archives(pages, str(folder))


def test_pages_come_back(spark, tmp_path):
    _, files = write(spark, tmp_path)
    found = read_records(index_archives(files)).collect()
    want = []
    for page_id, _, html in made_pages():
        payload = (html or "").encode()
        original = {LONG: 9, OTHER: 7}.get(html)
        revisit = original is not None and page_id is not None and page_id < original
        want.append((page_id, "revisit" if revisit else "response", original if revisit else None, len(payload),
                     hashlib.sha1(payload).hexdigest(), None if revisit else payload))
    key = repr
    assert sorted([(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if
                    r.payload else r.payload if r.payload is None else b"") for r in found], key=key) == sorted(want, key=key)
    assert {r.url for r in found if r.page_id == 9} == {"http://b.example/?q=a%20b%0D%0AX:%201"}


def test_chosen_records_in_small_reads(spark, tmp_path):
    _, files = write(spark, tmp_path)
    index = index_archives(files)
    chosen = index.where(F.col("url").startswith("http://a.example/") & (F.col("record_type") == "response"))
    for options in ({}, {"gap": 0, "most": 1}, {"gap": 1 << 30, "block": 100}):
        assert sorted(r.page_id or 0 for r in read_records(chosen, **options).collect()) == [0, 5, 6, 7, 7, 8, 10]


def test_archives_are_ordinary_files(spark, tmp_path):
    _, files = write(spark, tmp_path)
    for (file,) in files.collect():
        with gzip.open(file) as content:
            assert content.read().startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")


def test_records_of_another_writer(spark, tmp_path):
    block = b"HTTP/1.0 404 Not Found\r\nServer: made-up\r\n\r\ngone"
    records = [b"WARC/1.0\r\nwarc-type: request\r\nContent-Length: 3\r\n\r\nGET\r\n\r\n",
               b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)]
    path = tmp_path / "other.warc.gz"
    path.write_bytes(b"".join(map(gzip.compress, records)))
    index = index_archives(spark.createDataFrame([(str(path),)], "file string"))
    assert [r.record_type for r in index.orderBy("offset").collect()] == ["request", "response"]
    (found,) = read_records(index).collect()
    assert (found.page_id, found.url, bytes(found.payload), found.payload_digest) == (None, None, b"gone", None)


def test_no_pages(spark, tmp_path):
    files = write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert read_records(index_archives(files)).isEmpty()
