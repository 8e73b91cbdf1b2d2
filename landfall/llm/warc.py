"""Archive web pages as WARC files compressed with a Zstandard dictionary, and read them back.

Each archive begins with a skippable frame that holds the dictionary; every record follows as a frame
of its own, so that a reader can start at any record.  Pages that repeat an earlier payload become
``revisit`` records that name the page holding it.

A task that writes an archive gives it a new name and reports it in the manifest.  Only archives in
the manifest count, so files left by lost or repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.groups import same, with_first
from landfall.session import keep

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: A dictionary is trained on the first records of its archive, up to this many bytes.
TRAINING_BYTES = 4 << 20
#: An archive is closed, and the next one begun, once it has this many compressed bytes.
ARCHIVE_BYTES = 256 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for URLs

MANIFEST = "path string, n_records bigint, compressed_bytes bigint"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "payload binary"
)


def _line(value: str) -> str:
    """``value`` fit for a header line: line breaks percent-encoded, all else as it is."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base32, as WARC digests write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                  date: str) -> bytes:
    """One uncompressed WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = payload_digest(payload)
    # A revisit refers to a record of the same archives with an equal payload, so that record's id is known here.
    record_id = lambda page, kind: f"<urn:uuid:{uuid.uuid5(_PAGE_NAMESPACE, f'{kind}:{page}:{date}:{digest}')}>"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, "revisit" if revisit else "response"),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _line(url),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": record_id(refers_to, "response") if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to if revisit else None,
        # Only an address with line breaks can't be read back from its header.
        "Page-URL": None if url is None or _line(url) == url else json.dumps(url),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def decode_record(record: bytes) -> dict:
    """The fields of :data:`RECORDS` from one uncompressed record; raises if a payload fails its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(headers[name]) if name in headers else None
    revisit = headers["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"payload of page {headers.get('Page-ID')} does not match its digest")
    url = json.loads(headers["Page-URL"]) if "Page-URL" in headers else headers.get("WARC-Target-URI")
    return {
        "page_id": number("Page-ID"), "url": url, "record_type": headers["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"), "payload_digest": digest, "payload": None if revisit else payload,
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1].split(b"\r\n")[0]),
    }


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary trained on ``records``; too few to train on serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(r[:1024] for r in records)[-DICTIONARY_BYTES:]


class _Archive:
    """One archive being written: the dictionary frame first, then a frame for each record."""

    def __init__(self, folder: str, sample: list[bytes], level: int):
        where, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path, self.records = f"{folder}/{name}", 0
        self._file = where.open_output_stream(f"{path}/{name}", compression=None)  # it is compressed record by record
        dictionary = build_dictionary(sample)
        self._file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self._pack = zstandard.ZstdCompressor(level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        self.bytes = 8 + len(dictionary)

    def add(self, record: bytes) -> None:
        frame = self._pack.compress(record)
        self._file.write(frame)
        self.bytes += len(frame)
        self.records += 1

    def close(self) -> tuple[str, int, int]:
        self._file.close()
        return self.path, self.records, self.bytes


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
               level: int = 3) -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the manifest.

    ``folder`` is a URI on storage that all executors share.  ``date`` is when the pages were fetched.
    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest ``page_id``
    becomes a response and the others revisits of it.  A null html is an empty payload; a null url is
    left out; a null ``page_id`` counts as the smallest.  Rows repeated whole are archived once each, all
    with the same record type.
    """
    where, path = fs.FileSystem.from_uri(folder)
    where.create_dir(path, recursive=True)
    manifest = pa.schema([("path", pa.string()), ("n_records", pa.int64()), ("compressed_bytes", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, waiting, size, done = None, [], 0, []
        for batch in batches:
            for page_id, url, html, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                record = encode_record(page_id, url, html.encode(), refers_to, revisit, date)
                if archive:
                    archive.add(record)
                    if archive.bytes >= ARCHIVE_BYTES:
                        done.append(archive.close())
                        archive = None
                    continue
                waiting.append(record)
                size += len(record)
                if size >= TRAINING_BYTES:
                    archive, waiting, size = _begin(folder, waiting, level), [], 0
        if waiting:
            archive = _begin(folder, waiting, level)
        if archive:
            done.append(archive.close())
        rows = [dict(zip(("path", "n_records", "compressed_bytes"), x, strict=True)) for x in done]
        yield pa.RecordBatch.from_pylist(rows, schema=manifest)

    page_id = F.col("page_id").cast("bigint").alias("page_id")
    html = F.coalesce(F.col("html"), F.lit("")).alias("html")
    rows = pages.select(page_id, "url", html, F.sha1(html).alias("digest"))
    small = keep(rows.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest"))
    firsts = with_first(small, ["digest"], "page_id", later_only=True).distinct()
    p, f = rows.alias("p"), firsts.alias("f")
    repeats = same(F.col("p.page_id"), F.col("f.page_id")) & (F.col("p.digest") == F.col("f.digest"))
    marked = p.join(f, repeats, "left").select(
        "p.page_id", "p.url", "p.html", F.col("f.first").alias("refers_to"), F.col("f.digest").isNotNull().alias("revisit")
    )
    return keep(marked.mapInArrow(write, MANIFEST))


def _begin(folder: str, records: list[bytes], level: int) -> _Archive:
    archive = _Archive(folder, records, level)
    for record in records:
        archive.add(record)
    return archive


def read_warc(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Every record of the archives in ``manifest``, with the columns of :data:`RECORDS`.

    A revisit has no ``payload`` of its own; its ``payload_bytes`` and ``payload_digest`` are those of the
    full payload.  One task reads one archive at a time, record by record.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in archived_records(uri):
                    rows.append(decode_record(record))
                    size += len(record)
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    archives = max(1, manifest.count())
    tasks = min(archives, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return manifest.select("path").repartition(tasks).mapInArrow(read, RECORDS)


def archived_records(uri: str) -> Iterator[bytes]:
    """The uncompressed records of one archive, in order."""
    where, path = fs.FileSystem.from_uri(uri)
    with where.open_input_stream(path, compression=None) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{uri} does not begin with a dictionary frame")
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
        frame = unpack.decompressobj()
        record = []
        while data := file.read(1 << 18):
            while data:
                record.append(frame.decompress(data))
                if not frame.eof:
                    break
                yield b"".join(record)
                data, record, frame = frame.unused_data, [], unpack.decompressobj()
