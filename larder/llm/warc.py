"""Writes web pages as WARC archives and reads them back.

Writing: a payload that occurs on several pages is stored once, with the page of the
largest id; the other pages get ``revisit`` records.  Payloads are sent in chunked transfer
framing.  A record longer than ``segment_bytes`` is split into a first segment and
``continuation`` records.

Reading: segments are grouped by the id of the record they continue, ordered by segment
number and joined; the total length and the payload digest are verified before the chunked
framing is removed.

A null payload counts as empty.  Repeated rows get a record each.  A page without an id
takes part like any other; it is the response only if all pages with its payload lack one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import batch, utf8

CHUNK_BYTES = 1 << 16
RECORD = ("record_id string, segment bigint, total_length bigint, record_type string, page_id bigint, url string, "
          "refers_to bigint, digest string, block binary")
_RECORD = pa.schema([("record_id", pa.string()), ("segment", pa.int64()), ("total_length", pa.int64()),
                     ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                     ("refers_to", pa.int64()), ("digest", pa.string()), ("block", pa.binary())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join([x for p in parts for x in (b"%x\r\n" % len(p), p, b"\r\n")] + [b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        if len(out[-1]) != size:
            raise ValueError("a chunk ends too early")
        at = end + 2 + size + 2


def choose_responses(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``, the page that stores the payload, where that is another page.

    Only ids and digests are shuffled to find the largest id of each payload; the payloads
    move once, by page id.  Payloads shorter than ``min_revisit_bytes`` are always stored.
    """
    keys = pages.select("page_id", F.sha1("payload").alias("sha"), F.length("payload").alias("size"))
    shared = keys.where(F.col("size") >= min_revisit_bytes).groupBy("sha") \
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.where(F.col("size") >= min_revisit_bytes).join(shared, "sha") \
        .where(~F.col("page_id").eqNullSafe(F.col("holder"))) \
        .select(F.col("page_id").alias("id"), F.col("sha").alias("revisit_sha"), "holder").distinct()
    return pages.withColumn("sha", F.sha1("payload")) \
        .join(revisits, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("sha") == F.col("revisit_sha")), "left") \
        .select("page_id", "url", "payload", F.col("holder").alias("refers_to"))


def _page_urn(page: int | None) -> str:
    return "" if page is None else str(page)


def _header(fields: list[tuple[str, object]]) -> bytes:
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in fields], "\r\n"]).encode()


def _records(page: int | None, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int) \
        -> Iterator[bytes]:
    """The record of one page, in as many segments as it takes."""
    own = f"<urn:uuid:{uuid.uuid4()}>"
    common = [("WARC-Date", "2000-01-01T00:00:00Z"),
              ("WARC-Target-URI", " ".join((url or "").split())), ("X-Page-Id", _page_urn(page))]
    digest = [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _header([("WARC-Type", "revisit"), ("WARC-Record-ID", own), *common, *digest,
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                       ("X-Refers-To-Page-Id", refers_to), ("Content-Length", len(block))]) + block + b"\r\n\r\n"
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for n, part in enumerate(parts, 1):
        fields = [("WARC-Type", "response" if n == 1 else "continuation"),
                  ("WARC-Record-ID", own if n == 1 else f"<urn:uuid:{uuid.uuid4()}>"), *common, *digest]
        if len(parts) > 1:
            fields.append(("WARC-Segment-Number", n))
        if n > 1:
            fields.append(("WARC-Segment-Origin-ID", own))
        if n == len(parts) > 1:
            fields.append(("WARC-Segment-Total-Length", len(block)))
        yield _header([*fields, ("Content-Length", len(part))]) + part + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 16, file_bytes: int = 64 << 20) -> DataFrame:
    """Write one or more archives per partition under ``folder`` and return their paths.

    ``pages`` has page_id, url, payload and refers_to.  Segments of one record may lie in
    different files.  A repeated task writes files of its own; only those of the task that
    succeeded are in the returned table, which is stored so that nothing is written twice.
    """
    schema = pa.schema([("path", pa.string()), ("records", pa.int64())])

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        file, name, size, count = None, "", 0, 0
        for rows in batches:
            for row in zip(*[c.to_pylist() for c in rows.columns], strict=True):
                for record in _records(*row, segment_bytes):
                    if file is None:
                        name, size, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                        file = store.open_output_stream(os.path.join(base, name), compression=None)
                    packer = zlib.compressobj(1, wbits=31)
                    packed = packer.compress(record) + packer.flush()
                    file.write(packed)
                    size, count = size + len(packed), count + 1
                    if size >= file_bytes:
                        file.close()
                        file = None
                        yield batch(schema, [f"{folder}/{name}"], [count])
        if file is not None:
            file.close()
            yield batch(schema, [f"{folder}/{name}"], [count])

    written = f"{folder}-files"
    pages.select("page_id", "url", "payload", "refers_to") \
        .mapInArrow(write, "path string, records bigint").write.parquet(written)
    return pages.sparkSession.read.parquet(written)


def _parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzipped archive, read piece by piece."""
    unpacker, data = zlib.decompressobj(wbits=31), b""
    out: list[bytes] = []
    while data or (data := stream.read(1 << 20)):
        out.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            record, out, unpacker = b"".join(out), [], zlib.decompressobj(wbits=31)
            head, _, rest = record.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[:int(fields["Content-Length"])]
    if out:
        raise ValueError("an archive ends within a record")


def read_segments(files: DataFrame) -> DataFrame:
    """One row per record or segment of the archives listed in ``files``."""

    def number(text: str | None) -> int | None:
        return int(text) if text else None

    def read(batches):
        for rows in batches:
            for path in rows["path"].to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                found, size = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for h, block in _parse(stream):
                        found.append((h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]),
                                      int(h.get("WARC-Segment-Number", 1)),
                                      number(h.get("WARC-Segment-Total-Length")) if "WARC-Segment-Number" in h
                                      else len(block), h["WARC-Type"], number(h["X-Page-Id"]),
                                      h["WARC-Target-URI"], number(h.get("X-Refers-To-Page-Id")),
                                      h["WARC-Payload-Digest"].removeprefix("sha1:"), block))
                        size += len(block)
                        if size > 1 << 22:
                            yield batch(_RECORD, *zip(*found, strict=True))
                            found, size = [], 0
                if found:
                    yield batch(_RECORD, *zip(*found, strict=True))

    # With a number of its own the exchange stays spread out, however short the list of paths is.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(tasks, "path").mapInArrow(read, RECORD)


def reassemble(segments: DataFrame) -> DataFrame:
    """One row per page: page_id, url, record_type, refers_to, digest, payload_bytes and payload.

    A revisit has no payload of its own; its length is that of the payload it refers to.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])
    whole = segments.groupBy("record_id").agg(
        F.max("total_length").alias("total_length"),
        F.min_by(F.struct("page_id", "url", "record_type", "refers_to", "digest"), "segment").alias("first"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts")) \
        .select("total_length", "first.*", "parts.segment", "parts.block")

    def join(batches):
        for rows in batches:
            out = []
            for total, page, url, kind, refers_to, digest, numbers, blocks in zip(
                    *[c.to_pylist() for c in rows.columns], strict=True):
                block = b"".join(blocks)
                if len(block) != total or numbers != list(range(1, len(numbers) + 1)):
                    raise ValueError(f"page {page}: {len(block)} of {total} bytes in segments {numbers}")
                head, _, body = block.partition(b"\r\n\r\n")
                if kind == "revisit":
                    size, payload = int(head.rpartition(b"Content-Length: ")[2]), None
                else:
                    payload = unchunked(body)
                    size = len(payload)
                    if payload_digest(payload) != digest:
                        raise ValueError(f"page {page}: the payload doesn't match its digest")
                out.append((page, url, kind, refers_to, digest, size, payload))
            if out:
                yield batch(schema, *zip(*out, strict=True))

    return whole.mapInArrow(join, "page_id bigint, url string, record_type string, refers_to bigint, digest string, "
                                  "payload_bytes bigint, payload binary")


def pages_of(df: DataFrame, page: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The columns that the archive writer takes, from a table of web pages."""
    return df.select(F.col(page).cast("long").alias("page_id"), F.col(url).alias("url"), utf8(html).alias("payload"))
