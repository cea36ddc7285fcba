"""Web archives (WARC): pages written as records, and records read back through an index.

Every record of an archive is compressed on its own, so it can be read without the rest. The
index comes first: a row per record with its file, offset, length, URL and digest. Records are
then chosen from the index, and neighbours in a file are fetched together in one read.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.documents import filesystem, stored
from ledgerline.session import require_checkpoint_dir

INDEX_SCHEMA = "file string, offset long, length long, record_type string, url string, payload_digest string"
RECORD_SCHEMA = ("page_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string, "
                 "payload binary")
PAGE = "urn:x-page:"  # record ids are this and the page's id
READ_BYTES = 1 << 20


def _headers(fields: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields).encode() + b"\r\n"


def _compressed(record: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(record) + packer.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """The record of a page: its response, or a note that page ``original`` had the same payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http if original is not None else http + payload
    fields: list[tuple[str, object]] = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", date),
        # White space and control characters would end the line or the address.
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if original is not None:
        fields += [("WARC-Refers-To", f"<{PAGE}{original}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return _compressed(b"WARC/1.1\r\n" + _headers(fields) + block + b"\r\n\r\n")


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields of ``data``, names in lower case, and what follows them."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, rest


def _digest(fields: dict[str, str]) -> str | None:
    """The payload's SHA-1 in hexadecimal, if the record names it."""
    kind, _, value = fields.get("warc-payload-digest", "").partition(":")
    return base64.b32decode(value).hex() if kind == "sha1" and len(value) == 32 else value.lower() or None


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) and returns the ``file`` names.

    ``folder`` is in a store that all executors share. Of rows with equal payloads of at least
    ``least_bytes``, the one with the largest ``page_id`` is written whole (each, if rows repeat
    that id), and the others only refer to it. A missing ``html`` is an empty payload; a row
    without an id is always written whole. Every task writes one file; one that is run again
    writes a new one, and only files of tasks that succeeded are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                            F.sha1(payload).alias("digest"))
    originals = (digested.where((F.length("payload") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first")).where("first < original").drop("first"))
    linked = digested.join(originals, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") < F.col("original"), F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            about = _headers([("format", "WARC File Format 1.1")])
            out.write(_compressed(b"WARC/1.1\r\n" + _headers([
                ("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date),
                ("Content-Type", "application/warc-fields"), ("Content-Length", len(about))]) + about + b"\r\n\r\n"))
            for batch in batches:
                for row in zip(*(batch.column(k) for k in range(batch.num_columns))):
                    page_id, url, page, digest, original = (value.as_py() for value in row)
                    out.write(_record(page_id, url, page, digest, original, date))
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})

    store, path = filesystem(folder)
    store.create_dir(path, recursive=True)
    return stored(linked.mapInArrow(write, "file string"))


def index_archives(files: DataFrame) -> DataFrame:
    """One row per record of the archives named in the column ``file``: where it is, its type, URL and digest.

    Archives have each record compressed by gzip on its own, as crawls publish them; a
    task reads one file at a time, record by record.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows = [(file, offset, length, fields.get("warc-type"), fields.get("warc-target-uri"), _digest(fields))
                        for offset, length, fields in _scan(file)]
                names = ("file", "offset", "length", "record_type", "url", "payload_digest")
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n in ("offset", "length") else pa.string())
                                                  for n, c in zip(names, list(zip(*rows)) or [[]] * 6)], names)

    return files.select("file").repartition(max(files.count(), 1)).mapInArrow(scan, INDEX_SCHEMA)


def _scan(file: str) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and WARC fields of each record of ``file``, with one block of it in memory."""
    store, path = filesystem(file)
    with store.open_input_stream(path, compression=None) as stream:
        offset, data = 0, stream.read(READ_BYTES)
        while data:
            unpacker, head, length = zlib.decompressobj(wbits=31), b"", 0
            while not unpacker.eof and data:
                part = unpacker.decompress(data)
                if b"\r\n\r\n" not in head:
                    head += part
                length += len(data) - len(unpacker.unused_data)
                data = unpacker.unused_data or stream.read(READ_BYTES)
            if not unpacker.eof:
                raise ValueError(f"{file} ends within the record at {offset}")
            yield offset, length, _split_headers(head)[0]
            offset += length


def read_records(index: DataFrame, gap: int = 1 << 16, most: int = 1 << 24, block: int = 1 << 24) -> DataFrame:
    """The pages behind the rows of ``index`` (from :func:`index_archives`) that are responses or revisits.

    Records at most ``gap`` bytes apart in a file are fetched in one read of up to ``most``
    bytes, or of one record if that is longer. A file's records are dealt to tasks in blocks of
    ``block`` bytes. A revisit has no ``payload``, but the size and digest of the one it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, end, places in _ranges(zip(*(c.to_pylist() for c in batch.columns)), gap, most):
                store, path = filesystem(file)
                with store.open_input_file(path) as source:
                    data = source.read_at(end - start, start)
                rows, size = [], 0
                for k, (at, length) in enumerate(places, 1):
                    record = zlib.decompress(data[at - start:at - start + length], wbits=31)
                    rows.append(_page(record))
                    size += len(record)
                    if size >= READ_BYTES or k == len(places):  # few compressed bytes can hold very many
                        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (
                            pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                            RECORD_SCHEMA.replace(",", "").split()[::2])
                        rows, size = [], 0

    places = index.where(F.col("record_type").isin("response", "revisit")).select("file", "offset", "length")
    # The rows are small for what they stand for, so the number of tasks follows the bytes to read.
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // block
    return (places.repartition(tasks, "file", F.floor(F.col("offset") / block)).sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORD_SCHEMA))


def _ranges(places: Iterator[tuple[str, int, int]], gap: int, most: int) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Joins sorted (file, offset, length) into (file, start, end, places within)."""
    of, start, end, within = "", 0, 0, []
    for file, offset, length in places:
        if within and (file != of or offset - end > gap or offset + length - start > most):
            yield of, start, end, within
            within = []
        if not within:
            of, start, end = file, offset, offset
        within.append((offset, length))
        end = max(end, offset + length)
    if within:
        yield of, start, end, within


def _page(record: bytes) -> tuple[int | None, str, str | None, int | None, int, str | None, bytes | None]:
    """The values of ``RECORD_SCHEMA`` in an uncompressed record."""
    fields, rest = _split_headers(record)
    http, payload = _split_headers(rest[:int(fields["content-length"])])
    revisit = fields["warc-type"] == "revisit"
    named = [re.fullmatch(f"<{PAGE}(-?\\d+)>", fields.get(name, "")) for name in ("warc-record-id", "warc-refers-to")]
    page_id, refers_to = (int(found[1]) if found else None for found in named)
    return (page_id, fields["warc-type"], fields.get("warc-target-uri"), refers_to,
            int(http.get("content-length", 0)) if revisit else len(payload), _digest(fields), None if revisit else payload)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes the ``pages`` under ``base`` as archives and returns what the archives hold, per page.

    Size and digest of a response are those of the payload as read; a revisit's are as recorded.
    """
    folder = f"{require_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{base.rstrip('/')}/pages.parquet")
    records = read_records(stored(index_archives(write_archives(pages, folder))))
    return records.select("page_id", "payload_bytes", F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
                          "record_type", "refers_to", "url")
