"""Web archives: write pages as WARC records with an index, and read records by byte range.

Every record is a gzip member of its own, so it can be read alone. Archives are written in
parallel, one or more per task. The index is the list of what was written: a file left by a
task that was lost and run again is in no index row and is never read.
"""

from __future__ import annotations

import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_path, materialize

PAGE = "urn:x-page:"
INDEX = ("page_id long, url string, payload_digest string, record_type string, file string, "
         "offset long, length long")
READ_AHEAD, MAX_READ = 1 << 16, 1 << 23


def packed(data: bytes) -> bytes:
    """One gzip member."""
    squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that names the response and has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{PAGE}{page_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return packed("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one unpacked record."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def base32_sha1(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def first_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of every page that repeats another's payload.

    Of equal payloads of at least ``min_bytes`` bytes the smallest ``page_id`` comes first.
    """
    spark = pages.sparkSession
    known = materialize(spark, pages.where(F.length("payload") >= min_bytes).select("page_id", "digest"), "warc-digests")
    firsts = materialize(spark, known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"), "warc-firsts")
    return known.join(firsts, "digest").where("page_id <> refers_to").distinct()


def write_archives(pages: DataFrame, min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
                   archive_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``); return the index.

    The payload is the html in UTF-8, empty for a null. Pages that repeat a payload are
    revisits of the first. Equal rows are written once each. The index has the file, offset
    and length of each record with its page, url, digest and type.
    """
    folder = fresh_path(pages.sparkSession, "warc")
    payload = F.coalesce(pages["html"].cast("binary"), F.lit(b""))
    given = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), payload.alias("payload"))
    given = given.withColumn("digest", F.sha1("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, payload, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                    if out is None or offset >= archive_bytes:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    digest = base32_sha1(payload)
                    data = record(page_id, url, payload, digest, refers_to, date)
                    out.write(data)
                    kind = "response" if refers_to is None else "revisit"
                    rows.append((page_id, url, digest, kind, f"{folder}/{name}", offset, len(data)))
                    offset += len(data)
                columns = list(zip(*rows)) or [()] * 7
                kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[
                    "page_id", "url", "payload_digest", "record_type", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    placed = given.join(first_pages(given, min_bytes), ["page_id", "digest"], "left")
    return materialize(pages.sparkSession, placed.select("page_id", "url", "payload", "refers_to")
                       .mapInArrow(write, INDEX), "warc-index")


def ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join records of one file that lie close together into one read of bounded size.

    Takes (file, offset, length) in order; gives file, start, end and the records inside.
    """
    held: list[tuple[int, int]] = []
    name, start, end = "", 0, 0
    for file, offset, length in rows:
        if held and (file != name or offset > end + READ_AHEAD or offset + length > start + MAX_READ):
            yield name, start, end, held
            held = []
        if not held:
            name, start, end = file, offset, offset
        held.append((offset, length))
        end = max(end, offset + length)
    if held:
        yield name, start, end, held


def read_records(index: DataFrame, payload: bool = True) -> DataFrame:
    """Read the records that ``index`` rows name, by their byte ranges.

    The rows are sorted by file and offset across the cluster, so each task reads a stretch of
    few files, close records in one go. Gives ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``payload`` if wanted (null for revisits). Raises on a record whose payload does not have
    the digest it states.
    """
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()] + [pa.binary()] * payload
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * payload
    page = lambda field: int(field[len(PAGE) + 1:-1]) if field and field[len(PAGE) + 1:-1] != "None" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths, given = [c.to_pylist() for c in batch.columns]
            urls = dict(zip(zip(files, offsets), given))
            for file, start, end, inside in ranges(list(zip(files, offsets, lengths))):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as archive:
                    data = archive.read_at(end - start, start)
                rows = []
                for offset, length in inside:
                    warc, http, body = parse(zlib.decompress(data[offset - start:offset - start + length], 31))
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = warc["WARC-Type"] == "revisit"
                    if not revisit and base32_sha1(body) != digest:
                        raise ValueError(f"damaged record at {offset} of {file}")
                    rows.append((page(warc["WARC-Record-ID"]), urls[file, offset], warc["WARC-Type"],
                                 page(warc.get("WARC-Refers-To")), int(http["Content-Length"]), digest,
                                 None if revisit else body)[:len(names)])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    spots = index.select("file", "offset", "length", "url")
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string") + ", payload binary" * payload
    return (spots.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema))
