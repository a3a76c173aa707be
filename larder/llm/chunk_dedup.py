"""Removes passages that a corpus holds already, by content-defined chunking.

A gear hash rolls over the bytes of every text and a chunk ends where the hash falls below a
limit.  The hash sees 16 bytes only, so text put in before a passage moves the passage's chunks
but doesn't change them.  Chunks are compared by their 96-bit digests.

The first occurrence of a chunk stays: the one in the text with the smallest id, and within a
text the one farthest to the left.  Later ones go where such chunks follow each other for
``least_run`` bytes; shorter runs are common phrases and stay.  So no content is lost, and a
text without long repeats keeps every byte.

Equal texts are worked on once and found at any length, so copies of a short text are known too.  Null and empty texts have no chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.arrays import MIX_A, batch, binary_parts, mix, slices, utf8
from larder.llm.suffix_dedup import text_keys
from larder.sinks import run_folder

GEAR = (mix(np.arange(1, 257, dtype=np.uint64), MIX_A) >> np.uint64(48)).astype(np.uint16)
LEAST_CHUNK, MOST_CHUNK, MEAN_GAP = 16, 256, 16
LEAST_RUN = 100
BLOCK_BYTES = 4 << 20
DIGEST_BYTES = 12
NO_ID = 2**63 - 1


def chunk_ends(text: np.ndarray) -> list[int]:
    """Where the chunks of a text end; the last one ends with the text."""
    rolled = GEAR[text]
    for step in (1, 2, 4, 8):
        rolled[step:] += rolled[:-step] << step
    ends, last = [], 0
    for at in [*(np.flatnonzero(rolled < (1 << 16) // MEAN_GAP) + 1).tolist(), len(text)]:
        if at - last < LEAST_CHUNK and at < len(text):
            continue
        while at - last > MOST_CHUNK:
            last += MOST_CHUNK
            ends.append(last)
        if at > last:
            ends.append(at)
            last = at
    return ends


def repeated_runs(ends: list[int], repeated: list[bool], least_run: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs of repeated chunks with ``least_run`` bytes or more: (first chunk, last + 1, start, end)."""
    first = None
    for i, again in enumerate([*repeated, False]):
        if again and first is None:
            first = i
        elif not again and first is not None:
            start = ends[first - 1] if first else 0
            if ends[i - 1] - start >= least_run:
                yield first, i, start, ends[i - 1]
            first = None


class Block:
    """The chunk digests of some texts, which are in the order of their ids."""

    def __init__(self, row: dict):
        self.ids, self.counts = (np.frombuffer(row[c], "<i8").tolist() for c in ("ids", "counts"))
        self.digests = row["digests"]

    def texts(self) -> Iterator[tuple[int, list[bytes]]]:
        """Id and chunk digests of each text."""
        at = 0
        for key, count in zip(self.ids, self.counts, strict=True):
            yield key, [self.digests[i:i + DIGEST_BYTES] for i in range(at, at + count * DIGEST_BYTES, DIGEST_BYTES)]
            at += count * DIGEST_BYTES


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """The texts in blocks of about ``block_bytes``, cut into chunks."""
    names = ["ids", "k1", "k2", "copies", "lengths", "counts", "ends", "digests", "text"]
    schema = pa.schema([("block", pa.int64()), *[(n, pa.binary()) for n in names]])

    def cut(batches):
        # A block's number holds the task and its place there; the stored table keeps it.
        from pyspark import TaskContext
        number = TaskContext.get().partitionId() << 32
        for rows in batches:
            data, offsets = binary_parts(rows["text"])
            keys = {c: rows[c].to_numpy() for c in ("id", "k1", "k2", "copies")}
            for a, b in slices(np.diff(offsets), block_bytes):
                order = a + np.lexsort((keys["k1"][a:b], keys["id"][a:b]))
                parts, counts, ends, digests = [], [], [], []
                for i in order.tolist():
                    text = data[offsets[i]:offsets[i + 1]]
                    found, raw = chunk_ends(text), text.tobytes()
                    digests += [blake2b(raw[s:e], digest_size=DIGEST_BYTES).digest()
                                for s, e in zip([0, *found], found, strict=False)]
                    ends += found
                    counts.append(len(found))
                    parts.append(raw)
                numbers = [*[keys[c][order] for c in ("id", "k1", "k2", "copies")], [len(p) for p in parts], counts, ends]
                yield batch(schema, [number], *[[np.asarray(x, "<i8").tobytes()] for x in numbers],
                            [b"".join(digests)], [b"".join(parts)])
                number += 1

    return texts.mapInArrow(cut, "block bigint, " + ", ".join(f"{n} binary" for n in names))


def _held_earlier(blocks: DataFrame) -> DataFrame:
    """For each block, the chunks that a text of another block holds first: (block, digests, holders).

    A block lists each of its chunks once, however often it occurs there, so a frequent
    passage has as many rows as there are blocks at most.
    """
    schema = pa.schema([("digest", pa.binary()), ("block", pa.int64()), ("id", pa.int64())])

    def distinct(batches):
        for rows in batches:
            for row in _one_by_one(rows):
                first: dict[bytes, int] = {}
                for key, digests in Block(row).texts():
                    for d in digests:
                        first.setdefault(d, key)
                if first:
                    yield batch(schema, list(first), [row["block"]] * len(first), list(first.values()))

    listed = blocks.select("block", "ids", "counts", "digests") \
        .mapInArrow(distinct, "digest binary, block bigint, id bigint")
    holder = F.first(F.struct("id", "block")).over(Window.partitionBy("digest").orderBy("id", "block"))
    return listed.withColumn("holder", holder).where("holder.block <> block") \
        .groupBy("block").agg(F.collect_list(F.struct("digest", "holder.id")).alias("found")) \
        .select("block", F.col("found.digest").alias("earlier"), F.col("found.id").alias("holders"))


def repeated_chunks(df: DataFrame, key: str = "doc_id", text: str = "text", least_run: int = LEAST_RUN,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What is left of each distinct text that loses something or occurs in several rows.

    Returns k1, k2 (two hashes of the text, see ``text_keys``), id (the smallest integer ``key``
    of its rows, null if none has one), n_removed, n_spans, holders (ids of the texts that hold
    the removed chunks first) and kept (bytes).  Rows with another id than ``id`` are copies.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "repeated-chunks")
    texts = df.select(*text_keys(text), F.col(key).cast("bigint").alias("id"), utf8(text).alias("text")) \
        .where(F.length("text") > 0).groupBy("k1", "k2") \
        .agg(F.first("text").alias("text"), F.coalesce(F.min("id"), F.lit(NO_ID)).alias("id"), F.count("*").alias("copies"))
    size = df.agg(F.sum(F.length(utf8(text)))).first()[0] or 0
    table = "repeated_chunks_" + folder.rpartition("-")[2]
    _blocks(texts, block_bytes).write.bucketBy(max(1, min(10_000, size // (4 * block_bytes) + 1)), "block") \
        .option("path", f"{folder}/blocks").option("compression", "zstd").saveAsTable(table)
    blocks = spark.table(table)
    out = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("id", pa.int64()), ("n_removed", pa.int64()),
                     ("n_spans", pa.int64()), ("holders", pa.list_(pa.int64())), ("kept", pa.binary())])

    def remove(batches):
        for rows in batches:
            for row in _one_by_one(rows):
                found = list(_without_repeats(row, least_run))
                if found:
                    yield batch(out, *zip(*found, strict=True))

    return blocks.join(_held_earlier(blocks), "block", "left").mapInArrow(
        remove, "k1 bigint, k2 bigint, id bigint, n_removed bigint, n_spans bigint, holders array<bigint>, kept binary")


def _without_repeats(row: dict, least_run: int) -> Iterator[tuple]:
    """The result rows of one block."""
    holder = dict(zip(row["earlier"] or [], row["holders"] or [], strict=True))
    k1, k2, copies, lengths, ends = (np.frombuffer(row[c], "<i8").tolist()
                                     for c in ("k1", "k2", "copies", "lengths", "ends"))
    at = place = 0
    for i, (key, digests) in enumerate(Block(row).texts()):
        repeated = []
        for d in digests:
            repeated.append(d in holder)
            holder.setdefault(d, key)
        kept, last, removed, spans, holders = [], place, 0, 0, set()
        for a, b, start, end in repeated_runs(ends[at:at + len(digests)], repeated, least_run):
            kept.append(row["text"][last:place + start])
            last, removed, spans = place + end, removed + end - start, spans + 1
            holders.update(holder[d] for d in digests[a:b])
        at, place = at + len(digests), place + lengths[i]
        if removed or copies[i] > 1:
            yield k1[i], k2[i], None if key == NO_ID else key, removed, spans, sorted(holders - {NO_ID}), \
                b"".join([*kept, row["text"][last:place]])


def _one_by_one(rows: pa.RecordBatch) -> Iterator[dict]:
    """The rows as dictionaries; only one block at a time is copied out of the batch."""
    for i in range(len(rows)):
        yield rows.slice(i, 1).to_pylist()[0]

