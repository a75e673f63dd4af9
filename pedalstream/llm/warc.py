"""Pages as WARC archives that can be read record by record.

Archives often arrive as one gzip stream, which has to be inflated from the
start to reach any record.  The normaliser inflates such a stream once, writes
every record as a gzip member of its own and keeps an index of their offsets
beside the archive.  On the way, records that repeat the payload of another one
become ``revisit`` records without it.

Archives live in the session's shared work folder.  Tasks open them through
Arrow's file systems and hold one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstream.llm.tables import written
from pedalstream.settings import new_run_dir

CHUNK = 1 << 20
GZIP = 31
DATE = "1970-01-01T00:00:00Z"
ENTRY = "archive string, number long, page_id long, digest string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path inside it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(kind: str, page_id: int | None, url: str | None, digest: str, size: int, payload: bytes, refers: str = "") -> bytes:
    """One WARC record; its block is an HTTP response, without the body in a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {page_urn(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if kind == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {refers}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC headers, HTTP headers, payload) of one whole record."""
    head, _, block = raw.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip stream of any number of members, in pieces."""
    unpack = zlib.decompressobj(GZIP)
    data = b""
    while data or (data := stream.read(CHUNK)):
        yield unpack.decompress(data, CHUNK)
        data = unpack.unconsumed_tail
        if unpack.eof:
            data = unpack.unused_data
            unpack = zlib.decompressobj(GZIP)
    yield unpack.flush()


def records(stream: BinaryIO) -> Iterator[bytes]:
    """The raw records of a compressed archive, one at a time."""
    pieces = inflated(stream)
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        seen = 0
        while (end := held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(held)
            if not fill(seen + 1):
                raise ValueError("archive ends inside a record's header")
        head = bytes(held[:end]).decode()
        length = int(next(x for x in head.split("\r\n") if x.startswith("Content-Length: ")).split(": ")[1])
        size = end + 4 + length + 4
        if not fill(size):
            raise ValueError("archive ends inside a record")
        yield bytes(held[:size])
        del held[:size]


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write every page as a ``response`` into archives of one gzip stream each.

    A task begins a new archive after ``archive_bytes`` of records.  Returns one
    row per record (``ENTRY``).  File names are new in every attempt, so a task
    that runs again leaves complete files behind and never overwrites any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        store.create_dir(root)
        out, name, number, size = None, "", 0, 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(column for column in batch.columns)):
                if out is None:
                    name, number, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, pack = store.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(6, wbits=GZIP)
                payload = (html.as_py() or "").encode()
                digest = payload_digest(payload)
                raw = record("response", page_id.as_py(), url.as_py(), digest, len(payload), payload)
                out.write(pack.compress(raw))
                rows.append((name, number, page_id.as_py(), digest))
                number, size = number + 1, size + len(raw)
                if size >= archive_bytes:
                    out.write(pack.flush())
                    out.close()
                    out = None
            yield batch_of(rows, ENTRY)
        if out is not None:
            out.write(pack.flush())
            out.close()

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(run, ENTRY)


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a record batch with the long and string columns of a DDL schema."""
    fields = [field.split() for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields]
    )


def repeated_payloads(entries: DataFrame) -> DataFrame:
    """Per archive, the records that repeat a payload: ``repeats`` maps number to response.

    Of the records with equal payloads, the one with the largest page id keeps
    its payload; among rows that share this id, the last by archive and number.
    """
    order = F.struct("page_id", "archive", "number")
    kept = entries.groupBy("digest").agg(F.max(order).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeat = F.when(F.col("kept").isNotNull() & (F.col("kept") != order), F.struct("number", F.col("kept.page_id").alias("page_id")))
    return (
        entries.join(kept, "digest", "left")
        .groupBy("archive")
        .agg(F.map_from_entries(F.collect_list(repeat)).alias("repeats"))
    )


def normalise_archives(archives: DataFrame, folder: str, target: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own.

    ``archives`` has one row per file of ``folder`` and its ``repeats``.  Beside
    each new file in ``target`` lies its index ``<name>.index``, one JSON line per
    record with offset and length.  Returns the new names and numbers of records;
    as every attempt of a task takes new names, they are of complete files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, source = storage(folder)
        _, root = storage(target)
        store.create_dir(root)
        for batch in batches:
            rows = []
            for name, repeats in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                repeats, offset, count, new = dict(repeats), 0, 0, f"{uuid.uuid4().hex}.warc.gz"
                with (
                    store.open_input_stream(f"{source}/{name}", compression=None) as stream,
                    store.open_output_stream(f"{root}/{new}", compression=None) as out,
                    store.open_output_stream(f"{root}/{new}.index", compression=None) as index,
                ):
                    for number, raw in enumerate(records(stream)):
                        if number in repeats:
                            warc, http, _ = parse(raw)
                            page, digest = page_of(warc["WARC-Record-ID"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")
                            refers = page_urn(repeats[number])
                            raw = record("revisit", page, warc.get("WARC-Target-URI"), digest, int(http["Content-Length"]), b"", refers)
                        pack = zlib.compressobj(6, wbits=GZIP)
                        member = pack.compress(raw) + pack.flush()
                        out.write(member)
                        index.write((json.dumps({"offset": offset, "length": len(member)}) + "\n").encode())
                        offset, count = offset + len(member), count + 1
                rows.append((new, count))
            yield batch_of(rows, "archive string, records long")

    return archives.select("archive", "repeats").mapInArrow(run, "archive string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of normalised archives, read member by member through their indexes.

    Digests of responses are computed from the payload read; a payload that does
    not match its header is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_file(f"{root}/{name}") as archive, store.open_input_file(f"{root}/{name}.index") as index:
                    for line in index.read().splitlines():
                        entry = json.loads(line)
                        archive.seek(entry["offset"])
                        warc, http, payload = parse(zlib.decompress(archive.read(entry["length"]), GZIP))
                        kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: payload at {entry['offset']} does not match its digest")
                        rows.append(
                            (
                                page_of(warc["WARC-Record-ID"]),
                                warc.get("WARC-Target-URI"),
                                int(http["Content-Length"]),
                                digest,
                                kind,
                                page_of(warc.get("WARC-Refers-To")),
                            )
                        )
                        if len(rows) == 10_000:
                            yield batch_of(rows, RECORD)
                            rows = []
                yield batch_of(rows, RECORD)

    return archives.select("archive").mapInArrow(run, RECORD)


def archive_pages(pages: DataFrame, archive_bytes: int = 1 << 28) -> DataFrame:
    """Archive pages, normalise the archives and read them back: one row per page.

    A null page has an empty payload; an empty table gives no archives and no
    rows; repeated rows are records each, of which one keeps the payload.
    """
    spark = pages.sparkSession
    raw, normalised = new_run_dir(spark, "archives"), new_run_dir(spark, "normalised")
    entries = written(write_archives(pages, raw, archive_bytes), "entries")
    files = entries.select("archive").distinct().count()
    archives = repeated_payloads(entries).repartition(max(1, files))
    done = written(normalise_archives(archives, raw, normalised), "normalised-archives")
    return read_archives(done.repartition(max(1, files)), normalised)
