"""Removes long strings that occur more than once in a corpus, by difference-cover sampling.

Positions of a text whose number modulo v lies in a difference cover are sampled.  For any
two equal strings of ``window`` bytes, some offset below v falls on a sample in both, so
the strings that start there and are v - 1 bytes shorter are equal too.

1. Every sampled tuple gets a name.  Names of long tuples are built from names of their
   halves, so equal tuples have equal names without a global ranking.
2. The names are sorted and neighbours compared.  Samples with a unique name are discarded:
   no suffix near them can share ``window`` bytes with another.
3. The remaining suffixes, those that reach a sample left over, are named over the whole
   window, sorted, and adjacent ones compared.

Equal texts are worked on once.  A name has 64 bits; two different windows of n get the
same with a probability of about n * n / 2**65.  Null and short texts lose nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import MIX_A, batch, binary_parts, mix, runs_of, slices, utf8
from larder.sinks import run_folder

# Perfect difference sets: each non-zero number modulo v is the difference of one pair.
COVERS = {7: [0, 1, 3], 13: [0, 1, 3, 9], 57: [0, 1, 6, 15, 22, 26, 45, 55],
          133: [0, 1, 25, 30, 40, 46, 53, 96, 100, 114, 122, 131]}
CHUNK_BYTES = 4 << 20
NAMES_PER_GROUP = 1 << 19


def cover_for(window: int) -> tuple[int, np.ndarray]:
    """The largest cover whose modulus is at most two thirds of the window, as a mask."""
    v = max([m for m in COVERS if 3 * m <= 2 * window], default=0)
    if window < 20:
        raise ValueError("the window must have 20 bytes at least")
    mask = np.zeros(v, bool)
    mask[COVERS[v]] = True
    return v, mask


def window_names(data: np.ndarray, length: int) -> np.ndarray:
    """A name for the ``length`` bytes from each position on; the last positions have none."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    names = mix(np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)), MIX_A)
    size = 8
    while 2 * size <= length:
        names = mix(names[:-size], names[size:])
        size *= 2
    return mix(names[:len(data) - length + 1], names[length - size:])


class Chunk:
    """Some texts in one byte array, with the arrays that all passes derive alike."""

    def __init__(self, text: bytes, lengths: bytes, window: int):
        self.data, self.lengths = np.frombuffer(text, np.uint8), np.frombuffer(lengths, "<i8")
        self.window = window
        self.v, self.cover = cover_for(window)
        self.ends = np.cumsum(self.lengths)

    def _parts(self):
        """Byte ranges of whole texts, small enough for the processor's cache."""
        for a, b in slices(self.lengths, 1 << 17):
            start = int(self.ends[a] - self.lengths[a])
            yield start, int(self.ends[b - 1]), self.lengths[a:b]

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and names (40 bits) of the sampled tuples."""
        length, at, names = self.window - self.v + 1, [], []
        for start, end, sizes in self._parts():
            found = window_names(self.data[start:end], length)
            begin = np.repeat(np.cumsum(sizes) - sizes, sizes)[:len(found)]
            place = np.arange(len(found)) - begin
            use = np.flatnonzero(self.cover[place % self.v] & (place + length <= np.repeat(sizes, sizes)[:len(found)]))
            at.append(use + start)
            names.append(found[use] >> np.uint64(24))
        return np.concatenate(at or [np.zeros(0, np.int64)]), np.concatenate(names or [np.zeros(0, np.uint64)])

    def suffixes(self, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and names of the windows that reach one of the samples left over."""
        near = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(near, np.maximum(kept - self.v + 1, 0), 1)
        np.add.at(near, kept + 1, -1)
        near = np.cumsum(near[:-1]) > 0
        at, names = [], []
        for start, end, sizes in self._parts():
            if near[start:end].any():
                found = window_names(self.data[start:end], self.window)
                last = np.repeat(np.cumsum(sizes), sizes)[:len(found)] - self.window
                use = np.flatnonzero(near[start:start + len(found)] & (np.arange(len(found)) <= last))
                at.append(use + start)
                names.append(found[use])
        return np.concatenate(at or [np.zeros(0, np.int64)]), np.concatenate(names or [np.zeros(0, np.uint64)])

    def kept_texts(self, repeated: np.ndarray):
        """For each text: removed bytes, removed runs and digest of the rest."""
        cover = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + self.window, -1)
        gone = np.cumsum(cover[:-1]) > 0
        for size, end in zip(self.lengths.tolist(), self.ends.tolist(), strict=True):
            part = gone[end - size:end]
            yield int(part.sum()), len(runs_of(part)[0]), self.data[end - size:end][~part].tobytes()


def _deal(names: np.ndarray, bits: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted names, how often each occurs, where each name went, and the bucket limits."""
    distinct, where, count = np.unique(names, return_inverse=True, return_counts=True)
    limits = np.array([(b << bits) // buckets for b in range(1, buckets)], np.uint64)
    return distinct, count, where, np.concatenate([[0], np.searchsorted(distinct, limits), [len(distinct)]])


def _pack(names: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _compare_neighbours(named: DataFrame, width: int) -> DataFrame:
    """For each chunk, which of its names other chunks have too: (chunk, [(bucket, bits)]).

    A bucket is a range of names, sorted in one task.  A chunk sends each name once, however
    often it occurs there, so one string can't fill a bucket.
    """
    schema = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("found", pa.binary())])

    def compare(rows: pa.Table) -> pa.Table:
        blobs = rows["names"].to_pylist()
        packed = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, width)
        full = np.zeros((len(packed), 8), np.uint8)
        full[:, :width] = packed
        names = full.view("<u8").ravel()
        order = np.argsort(names)
        same = names[order[1:]] == names[order[:-1]]
        found = np.zeros(len(names), bool)
        found[order[1:][same]] = True
        found[order[:-1][same]] = True
        cuts = np.cumsum([len(b) // width for b in blobs])[:-1]
        bits = [np.packbits(x).tobytes() for x in np.split(found, cuts)]
        return pa.table([rows["chunk"], rows["bucket"], pa.array(bits, pa.binary())], schema=schema)

    return named.groupBy("bucket").applyInArrow(compare, "chunk bigint, bucket bigint, found binary") \
        .groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("bucket", "found"))).alias("found")) \
        .select("chunk", F.col("found.bucket").alias("buckets"), F.col("found.found").alias("found"))


def _repeated(names: np.ndarray, bits: int, buckets: int, numbers: list[int] | None, found: list[bytes] | None) \
        -> np.ndarray:
    """Mask of the names that occur elsewhere, from the answers of all buckets."""
    distinct, count, where, limits = _deal(names, bits, buckets)
    other = count > 1
    for bucket, answer in zip(numbers or [], found or [], strict=True):
        a, b = limits[bucket], limits[bucket + 1]
        other[a:b] |= np.unpackbits(np.frombuffer(answer, np.uint8), count=b - a).astype(bool)
    return other[where]


def repeated_strings(df: DataFrame, window: int = 400, text: str = "text", chunk_bytes: int = CHUNK_BYTES,
                     names_per_group: int = NAMES_PER_GROUP) -> DataFrame:
    """What is left of each distinct text that loses something.

    Returns k1, k2 (see ``text_keys``), n_removed, n_spans and kept (bytes).  Every byte
    covered by a string of ``window`` bytes that also starts anywhere else in ``df`` goes.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "repeated-strings")
    v, cover = cover_for(window)
    texts = df.select(*text_keys(text), utf8(text).alias("text")).where(F.length("text") >= window) \
        .groupBy("k1", "k2").agg(F.first("text").alias("text"), F.count("*").alias("n"))

    def pack(batches):
        # A chunk's number holds the task and its place there; the stored table keeps it.
        from pyspark import TaskContext
        number = TaskContext.get().partitionId() << 32
        for rows in batches:
            data, offsets = binary_parts(rows["text"])
            for a, b in slices(np.diff(offsets), chunk_bytes):
                keys = [rows[k][a:b].to_numpy().astype("<i8").tobytes() for k in ("k1", "k2", "n")]
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([number], pa.int64()), **{k: [x] for k, x in zip(("k1", "k2", "n"), keys, strict=True)},
                    "lengths": [np.diff(offsets[a:b + 1]).astype("<i8").tobytes()],
                    "text": [data[offsets[a]:offsets[b]].tobytes()]})
                number += 1

    size = df.agg(F.sum(F.length(utf8(text)))).first()[0] or 0
    table = "repeated_strings_" + folder.rpartition("-")[2]
    texts.mapInArrow(pack, "chunk bigint, k1 binary, k2 binary, n binary, lengths binary, text binary") \
        .write.bucketBy(max(1, min(10_000, size // (4 * chunk_bytes) + 1)), "chunk") \
        .option("path", f"{folder}/chunks").option("compression", "zstd").saveAsTable(table)
    chunks = spark.table(table)
    buckets = int(size * cover.mean() // names_per_group) + 1
    named = "chunk bigint, bucket bigint, names binary"
    schema = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("names", pa.binary())])

    def dealt(chunk: int, names: np.ndarray, bits: int, width: int):
        distinct, _, _, limits = _deal(names, bits, buckets)
        full = np.flatnonzero(np.diff(limits))
        return batch(schema, [chunk] * len(full), full, [_pack(distinct[limits[i]:limits[i + 1]], width) for i in full])

    def name_samples(batches):
        for rows in batches:
            for row in _one_by_one(rows):
                yield dealt(row["chunk"], Chunk(row["text"], row["lengths"], window).samples()[1], 40, 5)

    def kept_samples(row: dict, chunk: Chunk) -> np.ndarray:
        at, names = chunk.samples()
        return at[_repeated(names, 40, buckets, row["buckets"], row["found"])]

    def name_suffixes(batches):
        for rows in batches:
            for row in _one_by_one(rows):
                chunk = Chunk(row["text"], row["lengths"], window)
                yield dealt(row["chunk"], chunk.suffixes(kept_samples(row, chunk))[1], 64, 8)

    def remove(batches):
        out = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                         ("kept", pa.binary())])
        for rows in batches:
            for row in _one_by_one(rows):
                chunk = Chunk(row["text"], row["lengths"], window)
                at, names = chunk.suffixes(kept_samples(row, chunk))
                again = at[_repeated(names, 64, buckets, row["buckets2"], row["found2"])]
                keys = [np.frombuffer(row[k], "<i8").tolist() for k in ("k1", "k2", "n")]
                found = []
                for k1, k2, n, size, (gone, spans, rest) in zip(*keys, chunk.lengths.tolist(), chunk.kept_texts(again),
                                                                strict=True):
                    if n > 1:
                        found.append((k1, k2, size, 1, b""))
                    elif gone:
                        found.append((k1, k2, gone, spans, rest))
                if found:
                    yield batch(out, *zip(*found, strict=True))

    first = _stored(_compare_neighbours(chunks.select("chunk", "text", "lengths").mapInArrow(name_samples, named), 5),
                    f"{folder}/samples")
    near = chunks.select("chunk", "text", "lengths").join(first, "chunk").mapInArrow(name_suffixes, named)
    second = _stored(_compare_neighbours(near, 8).toDF("chunk", "buckets2", "found2"), f"{folder}/suffixes")
    return chunks.join(first, "chunk").join(second, "chunk", "left") \
        .mapInArrow(remove, "k1 bigint, k2 bigint, n_removed bigint, n_spans bigint, kept binary")


def _one_by_one(rows: pa.RecordBatch):
    """The rows as dictionaries; only one chunk at a time is copied out of the batch."""
    for i in range(len(rows)):
        yield rows.slice(i, 1).to_pylist()[0]


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_keys(text: str = "text") -> list[Column]:
    """Two hashes that identify a text."""
    return [F.xxhash64(utf8(text)).alias("k1"), F.xxhash64(utf8(text), F.lit(1)).alias("k2")]


def whole_characters(kept: str) -> Column:
    """The remaining bytes as text; what is left of a character cut in two is dropped."""
    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else x.decode("utf-8", "ignore") for x in column.to_pylist()], pa.string())

    return text(kept)
