"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is the axis it
lies closest to.  Every table joins two such hashes into a bucket, and each vector also
visits the buckets of its next-closest axes (multiprobe).  All pairs that meet in a bucket
are verified by their cosine in double precision, so a link is never wrong; a pair that
meets in no bucket is missed, which the number of tables keeps rare.

Only vectors with equal, non-null labels are compared.  Null and zero vectors and those with
a null or non-finite component link with nothing.  Equal vectors are compared once and
counted as many times as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import batch, groups
from larder.llm.components import connected_components
from larder.sinks import run_folder, write_and_reload


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows, whose length is a power of two."""
    n, h = x.shape[1], 1
    while h < n:
        y = x.reshape(len(x), -1, 2, h)
        x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), n)
        h *= 2
    return x / np.sqrt(n)


@dataclass(frozen=True)
class CrossPolytope:
    """``tables`` hash tables; each vector visits one bucket and ``probes`` more in each."""

    tables: int = 10
    probes: int = 3
    seed: int = 11

    def _axes(self, vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """The three closest signed axes after a random rotation, and how far each is behind the first."""
        for _ in range(3):
            vectors = hadamard(vectors * rng.choice([-1.0, 1.0], vectors.shape[1]))
        size = np.abs(vectors)
        top = np.argsort(-size, axis=1, kind="stable")[:, :3]
        value = np.take_along_axis(vectors, top, 1)
        return 2 * top + (value < 0), np.abs(value[:, :1]) - np.abs(value)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket numbers by vector, table and probe."""
        width = max(4, 1 << (vectors.shape[1] - 1).bit_length())
        full = np.zeros((len(vectors), width))
        full[:, :vectors.shape[1]] = vectors
        rng, out = np.random.default_rng(self.seed), []
        for _ in range(self.tables):
            (a, behind_a), (b, behind_b) = self._axes(full, rng), self._axes(full, rng)
            codes = (a[:, :, None] * 2 * width + b[:, None, :]).reshape(len(full), 9)
            cost = (behind_a[:, :, None] ** 2 + behind_b[:, None, :] ** 2).reshape(len(full), 9)
            best = np.argsort(cost, axis=1, kind="stable")[:, :1 + self.probes]
            out.append(np.take_along_axis(codes, best, 1))
        return np.stack(out, axis=1).astype(np.int32)


def met_before(a: np.ndarray, b: np.ndarray, table: int, bucket: int) -> np.ndarray:
    """Which pairs also meet in an earlier bucket; only the first meeting counts a link."""
    out = np.zeros((len(a), len(b)), bool)
    for t in range(table + 1):
        for p in range(a.shape[2]):
            for q in range(b.shape[2]):
                same = a[:, None, t, p] == b[None, :, t, q]
                out |= same if t < table else same & (a[:, None, t, p] < bucket)
    return out


def least_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    label = np.arange(len(linked))
    while True:
        low = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label)))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def near_duplicates(df: DataFrame, cosine: float = 0.93, hashing: CrossPolytope | None = None, key: str = "vec_id",
                    vector: str = "embedding", label: str = "label", block: int = 256) -> DataFrame:
    """One row per vector: key, n_links, component_id and kept.

    A bucket with more than ``block`` vectors is cut into pieces that are compared two by
    two in tasks of their own; pairs are counted where they are found and never sent on.
    """
    spark, hashing = df.sparkSession, hashing or CrossPolytope()
    folder = run_folder(spark, "near-duplicates")
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(label).cast("string").alias("label"),
                     F.col(vector).cast("array<double>").alias("vector"))
    usable = F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("id", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")))
    distinct = rows.where("id is not null").groupBy("id") \
        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("n"))
    hashed_schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("space", pa.int64()),
                               ("vector", pa.binary()), ("codes", pa.binary())])

    def hash_vectors(batches):
        for part in batches:
            sizes = np.array([len(v) for v in part["vector"]])
            for size in np.unique(sizes):
                some = part.filter(pa.array(sizes == size))
                x = some["vector"].flatten().to_numpy().reshape(-1, size)
                x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
                codes = hashing.buckets(x)
                yield batch(hashed_schema, some["id"], some["n"], some["space"],
                            [v.tobytes() for v in x], [c.tobytes() for c in codes])

    spaces = F.xxhash64("label", F.size("vector")).alias("space")
    hashed = write_and_reload(
        distinct.select("id", "n", spaces, "vector")
        .mapInArrow(hash_vectors, "id bigint, n bigint, space bigint, vector binary, codes binary"), f"{folder}/hashed")
    slots = hashing.tables * (1 + hashing.probes)
    place_schema = pa.schema([("id", pa.int64()), ("space", pa.int64()), ("place", pa.int64())])

    def places(batches):
        for part in batches:
            codes = np.frombuffer(b"".join(part["codes"].to_pylist()), np.int32).reshape(-1, hashing.tables, slots // hashing.tables)
            table = np.arange(hashing.tables, dtype=np.int64)[None, :, None] << 32
            yield batch(place_schema, np.repeat(part["id"].to_numpy(), slots), np.repeat(part["space"].to_numpy(), slots),
                        (codes + table).ravel())

    visits = hashed.select("id", "space", "codes").mapInArrow(places, "id bigint, space bigint, place bigint")
    crowded = visits.groupBy("space", "place").agg(F.count("*").alias("members")).where("members > 1")
    pieces = F.ceil(F.col("members") / block)
    piece = F.pmod(F.xxhash64("id", F.lit(5)), pieces)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1),
                        lambda other: F.struct(F.least(piece, other).alias("i"), F.greatest(piece, other).alias("j")))
    meetings = visits.join(crowded, ["space", "place"]) \
        .select("id", "place", piece.alias("piece"), F.explode(pairs).alias("pair")) \
        .select("id", "place", "piece", "pair.i", "pair.j") \
        .join(hashed, "id")
    found_schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])

    def verify(batches):
        for table in groups(batches, "space", "place", "i", "j"):
            if len(table) < 2:
                continue
            place, i, j = (table[c][0].as_py() for c in ("place", "i", "j"))
            ids, n, side = (table[c].to_numpy() for c in ("id", "n", "piece"))
            x = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
            linked = x @ x.T >= cosine
            np.fill_diagonal(linked, False)
            if i != j:
                linked &= side[:, None] != side[None, :]
            if not linked.any():
                continue
            codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.int32).reshape(len(ids), hashing.tables, -1)
            some = np.flatnonzero(linked.any(axis=1))
            linked, codes, ids, n = linked[np.ix_(some, some)], codes[some], ids[some], n[some]
            new = linked & ~met_before(codes, codes, place >> 32, place & 0xFFFFFFFF)
            yield batch(found_schema, ids, ids[least_linked(linked)], new @ n)

    found = write_and_reload(
        meetings.select("id", "n", "space", "place", "piece", "i", "j", "vector", "codes")
        .repartition("space", "place", "i", "j").sortWithinPartitions("space", "place", "i", "j")
        .mapInArrow(verify, "a bigint, b bigint, links bigint"), f"{folder}/found")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b").distinct(), f"{folder}/components")
    per_vector = distinct.select("id", "n").join(links, F.col("id") == F.col("a"), "left") \
        .join(components, F.col("id") == F.col("node"), "left") \
        .select("id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("group"))
    named = rows.select("key", "id").join(per_vector, "id", "left")
    least = named.where("group is not null").groupBy("group").agg(F.min("key").alias("component_id"))
    return named.join(least, "group", "left") \
        .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "key").alias("component_id")) \
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
