"""WARC archives with dictionary-compressed records.

Each archive starts with a Zstandard dictionary trained on its own first
records, in a skippable frame; every record is a frame of its own, so a reader
can start at any record. Pages whose payload another page has are written as
revisit records that name the page holding the payload. Tasks write whole
archives into a shared folder and report them in a manifest table. Readers take
only archives in the manifest, so files of failed or repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.session import cut_lineage, new_folder

#: Magic number of the skippable frame that holds a WARC archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
SAMPLE_BYTES, DICTIONARY_BYTES = 8 << 20, 64 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "/", path))


def _header(fields: list[tuple[str, object]]) -> bytes:
    return b"".join(f"{k}: {v}\r\n".encode() for k, v in fields if v is not None)


def _record(page_id, url, payload: bytes, refers_to, revisit: bool, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    block = http if revisit else http + payload
    return b"WARC/1.1\r\n" + _header([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("WARC-Profile", _PROFILE if revisit else None),
        ("Page-ID", page_id),
        ("Refers-To-Page-ID", refers_to if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]) + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]):
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except (zstandard.ZstdError, ValueError):  # too few or too uniform records to learn from
        return None


def _write(folder: str, records: Iterator[bytes], archive_bytes: int) -> Iterator[tuple[str, int]]:
    """Writes archives of about `archive_bytes` compressed bytes; yields their paths and record counts."""
    import zstandard

    store, base = _store(folder)
    while True:
        first, held = [], 0
        while held < SAMPLE_BYTES and (record := next(records, None)) is not None:
            first.append(record)
            held += len(record)
        if not first:
            return
        dictionary = _dictionary(first)
        compressor = zstandard.ZstdCompressor(level=9, dict_data=dictionary, write_content_size=True)
        path, n = f"{base}/{uuid.uuid4().hex}.warc.zst", 0
        with store.open_output_stream(path, compression=None) as out:
            if dictionary:
                content = dictionary.as_bytes()
                out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
            for record in first:
                out.write(compressor.compress(record))
            n = len(first)
            first.clear()
            while out.tell() < archive_bytes and (record := next(records, None)) is not None:
                out.write(compressor.compress(record))
                n += 1
        yield path, n


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0, archive_mb: int = 1024, date: dt.datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes one record per page and returns the manifest (`path`, `records`).

    The payload is the page's html in UTF-8; null is an empty payload. Of equal
    payloads of at least `min_revisit_bytes` bytes, the page with the largest id
    is the response and the others revisit it. Rows that repeat that id are
    responses too, and so are all rows of a payload that no row with an id has.
    A null url leaves out the target URI; spaces and control characters in a
    url are percent-encoded. An empty table gives no archives. `date` is the
    capture time written to all records, now unless given. `folder` must be
    reachable by all executors.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, base = _store(folder)
    store.create_dir(base, recursive=True)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= min_revisit_bytes, F.unhex(F.sha1("html"))))
    shared = rows.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "html", "first_id")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*batch.columns):
                    page, url, html, first = (x.as_py() for x in row)
                    yield _record(page, url, html.encode(), first, first is not None and page != first, stamp)

        for path, n in _write(folder, records(), archive_mb << 20):
            yield pa.record_batch([pa.array([path]), pa.array([n], pa.int64())], ["path", "records"])

    return cut_lineage(rows.mapInArrow(archive, "path string, records long"), "warc-manifest")


def _fields(stream: io.BytesIO) -> dict[str, str]:
    found = {}
    for line in stream:
        if line == b"\r\n":
            break
        name, _, value = line.decode().partition(":")
        found[name.strip()] = value.strip()
    return found


def _records(source) -> Iterator[bytes]:
    """The uncompressed records of an archive, one frame at a time."""
    import zstandard

    dictionary, data = None, source.read(8)
    if int.from_bytes(data[:4], "little") == DICTIONARY_FRAME:
        dictionary, data = zstandard.ZstdCompressionDict(source.read(int.from_bytes(data[4:], "little"))), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(1 << 16):
        frame, parts = reader.decompressobj(), []
        while data:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = source.read(1 << 16)
        if not frame.eof:
            raise ValueError("an archive ends within a record")
        data = frame.unused_data
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    stream = io.BytesIO(record)
    stream.readline()  # WARC/1.1
    warc = _fields(stream)
    block = io.BytesIO(stream.read(int(warc["Content-Length"])))
    block.readline()  # HTTP status
    http, payload = _fields(block), block.read()
    kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    page, refers_to = (int(warc[name]) if name in warc else None for name in ("Page-ID", "Refers-To-Page-ID"))
    return page, warc.get("WARC-Target-URI"), payload if kind == "response" else None, int(http["Content-Length"]), digest, kind, refers_to


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives in `manifest`, whose files lie in the store of `folder`.

    `payload` is null for revisit records; `payload_bytes` and `payload_digest`
    (base32 SHA-1) describe the full payload of either kind. The payload of a
    response is checked against its digest, and damage fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [x.split()[0] for x in _SCHEMA.split(", ")]
        give = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        store, _ = _store(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(path) as source:
                    rows, held = [], 0
                    for row in map(_parse, _records(source)):
                        rows.append(row)
                        held += 200 + len(row[2] or b"")
                        if held > 8 << 20:
                            yield give(rows)
                            rows, held = [], 0
                    if rows:
                        yield give(rows)

    return manifest.select("path").mapInArrow(read, _SCHEMA)
