"""Draws the documents that look most like a target corpus, by hashed word n-grams.

A feature is a run of 1 to ``longest`` consecutive words, joined by one space; its bucket is the
CRC-32 of its bytes modulo ``buckets``.  A bucket that is more frequent in the target than in the
documents has a positive gain, and a document's weight is the mean gain of its features.
Noise derived from the document's id turns the largest scores into a random draw by weight.

Most features are made of few words.  The head of the vocabulary is sent to all tasks: the CRC
state of each frequent word, and the bucket of each frequent pair.  Other features are hashed
directly, so the head saves time but never changes a result.  Its size is bounded by
``HEAD_WORDS`` words of ``HEAD_BYTES`` bytes, and as many pairs of them.

Words are lower-case (A-Z only) and consist of ASCII letters, digits and all characters beyond
ASCII.  Null, empty and word-less texts have no features and weight 0.  Rows that share an id get
the same noise, and a null id counts as an empty one.  With an empty target or no documents the
bucket totals are 0 and the formula still holds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import batch, slices, utf8
from larder.operators.datasets import ordinal_positions
from larder.sinks import run_folder, write_and_reload

HEAD_WORDS = 1 << 16
HEAD_BYTES = 64
BATCH_BYTES = 8 << 20
# Letters A-Z become lower case; ASCII characters that are neither letter nor digit separate words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class WordStates(dict):
    """CRC-32 states of words; those outside the head are computed and not kept."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class PairBuckets(dict):
    """Buckets of word pairs; those outside the head follow from the first word's state."""

    def __init__(self, known: dict, states: WordStates, buckets: int):
        super().__init__(known)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


@dataclass(frozen=True)
class Features:
    """The settings of the hashing, and the head of the vocabulary."""
    longest: int
    buckets: int
    words: dict[bytes, int]
    pairs: dict[tuple[bytes, bytes], int]

    def reader(self):
        """A function from a text to its number of words and the buckets of its features."""
        states = WordStates(self.words)
        pairs = PairBuckets(self.pairs, states, self.buckets)

        def read(text: bytes) -> tuple[int, np.ndarray]:
            words = text.translate(_NORMAL).split()
            state = np.fromiter(map(states.__getitem__, words), np.int64, len(words))
            found = [state % self.buckets]
            if self.longest > 1 and len(words) > 1:
                found.append(np.fromiter(map(pairs.__getitem__, zip(words, words[1:], strict=False)), np.int64, len(words) - 1))
            for n in range(3, self.longest + 1):
                runs = (b" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
                found.append(np.fromiter((zlib.crc32(r) % self.buckets for r in runs), np.int64))
            return len(words), np.concatenate(found)

        return read


def _texts(df: DataFrame, text: str) -> DataFrame:
    return df.select(utf8(text).alias("text"))


def _frequent(df: DataFrame, text: str, size: int, known: frozenset[bytes] | None = None) -> list[tuple]:
    """Words that make up more than 1 / size of all words, or pairs of ``known`` words that do.

    There can't be more than ``size`` of them.  A batch of texts only reports those above a
    quarter of that share, which bounds its rows; a word rarely seen in most batches may be missed.
    """
    def count(batches):
        schema = pa.schema([("first", pa.binary()), ("second", pa.binary()), ("n", pa.int64())])
        for rows in batches:
            texts = rows["text"]
            for a, b in slices(np.array([len(t.as_buffer() or b"") for t in texts]), BATCH_BYTES):
                found, total = Counter(), 0
                for t in texts[a:b]:
                    words = t.as_py().translate(_NORMAL).split()
                    total += len(words)
                    found.update(words if known is None else
                                 (p for p in zip(words, words[1:], strict=False) if p[0] in known and p[1] in known))
                often = [(w, n) for w, n in found.items() if 4 * size * n > total]
                if known is None:
                    often = [((w, None), n) for w, n in often if len(w) <= HEAD_BYTES]
                yield batch(schema, *zip((None, None, total), *[(*w, n) for w, n in often], strict=True))

    folder = run_folder(df.sparkSession, "vocabulary")
    counts = write_and_reload(_texts(df, text).mapInArrow(count, "first binary, second binary, n bigint")
                              .groupBy("first", "second").agg(F.sum("n").alias("n")), f"{folder}/{known is None}")
    total = counts.where("first is null").first()
    return [(bytes(r.first), r.second and bytes(r.second)) for r in
            counts.where(F.col("first").isNotNull() & (F.col("n") * size > total.n)).collect()] if total else []


def learn_features(df: DataFrame, longest: int = 1, buckets: int = 10_000, text: str = "text",
                   head: int = HEAD_WORDS) -> Features:
    """The hashing of n-grams up to ``longest`` words, with the frequent words and pairs of ``df`` as its head."""
    words = {w: zlib.crc32(w) for w, _ in _frequent(df, text, head)}
    pairs = _frequent(df, text, head, frozenset(words)) if longest > 1 else []
    return Features(longest, buckets, words, {(a, b): zlib.crc32(b" " + b, words[a]) % buckets for a, b in pairs})


def bucket_totals(df: DataFrame, features: Features, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    shared = df.sparkSession.sparkContext.broadcast(features)

    def count(batches):
        read, total = shared.value.reader(), np.zeros(shared.value.buckets, np.int64)
        for rows in batches:
            for t in rows["text"]:
                total += np.bincount(read(t.as_py())[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield batch(pa.schema([("bucket", pa.int64()), ("n", pa.int64())]), used, total[used])

    out = np.zeros(features.buckets, np.int64)
    for r in _texts(df, text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    n, s, t = float(len(source)), source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a digest of the seed and the row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(df: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_features, weight, score and rank of every row; rows that aren't drawn have no rank.

    ``percent`` of the documents with ``least_words`` words or more are drawn, largest score first.
    """
    features = learn_features(df, longest, buckets, text)
    gains = bucket_gains(bucket_totals(df, features, text), bucket_totals(target, features, text))
    shared = df.sparkSession.sparkContext.broadcast((features, gains))
    found = "struct<n_words: bigint, n_features: bigint, weight: bigint>"

    @F.arrow_udf(found)
    def weigh(texts: pa.Array) -> pa.Array:
        features, gains = shared.value
        read, rows = features.reader(), []
        for t in texts:
            words, at = read(t.as_py())
            rows.append((words, len(at), int(gains[at].sum()) // max(len(at), 1)))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 3)],
                                          ["n_words", "n_features", "weight"])

    weighed = df.select(F.col(key).alias("key"), weigh(utf8(text)).alias("found")).select("key", "found.*") \
        .withColumn("score", F.col("weight") + noise("key", seed)).withColumn("short", F.col("n_words") < least_words) \
        .withColumn("falling", -F.col("score"))
    weighed = write_and_reload(weighed, f"{run_folder(df.sparkSession, 'weights')}/documents")
    drawn = weighed.where(~F.col("short")).count() * percent // 100
    position = F.col("position") + 1
    return ordinal_positions(weighed, ["short", "falling", "key", "n_words", "weight"]) \
        .select(F.col("key").alias(key), "n_features", "weight", "score", F.when(position <= drawn, position).alias("rank"))
