"""An interpolated modified Kneser-Ney bigram model of a corpus.

Spark counts the words and then the pairs of words.  Each worker adds up what it reads and
sends sorted arrays of hashes with counts; a range of words is merged in one task and
stored as sorted arrays in the shared work folder.  Scoring tasks map these files into
memory and look words and pairs up by binary search.

A text is its lower-case words between ASCII white space and one end mark.  Null and empty
texts have the end mark only.  Words never seen share the mass that the smoothing leaves
for them.  Without any training text, every token gets the same probability of 1.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import shared_arrays
from larder.llm.arrays import batch, keyed_texts, slices, utf8
from larder.sinks import run_folder, write_and_reload

END = np.uint64(0xFFFFFFFFFFFFFFFF)
SLICE_BYTES = 4 << 20
HELD_PAIRS = 4_000_000
TOKENS_PER_GROUP = 2_000_000


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by the end mark, and the texts' token counts."""
    words = [t.lower().split() for t in texts]
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    out = np.empty(int(sizes.sum()), np.uint64)
    last = np.cumsum(sizes) - 1
    inner = np.ones(len(out), bool)
    inner[last] = False
    out[inner] = np.fromiter((xxhash.xxh64_intdigest(x) for w in words for x in w), np.uint64, len(out) - len(words))
    out[last] = END
    return out, sizes


def add_up(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys with the sums of their counts."""
    if not len(keys):
        return keys, *counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], *[np.add.reduceat(c[order], starts) for c in counts]


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for rows in batches:
        texts = rows["text"].to_pylist()
        for a, b in slices(np.array([len(t) for t in texts]), SLICE_BYTES):
            yield rows.slice(a, b - a), texts[a:b]


class Vocabulary:
    """Word hashes in order; a word's number is its place.  The ranges lie in one file each."""

    def __init__(self, lines: list[str], starts: list[int]):
        self.parts = [shared_arrays.load(line) for line in lines]
        self.starts = np.array(starts, np.int64)
        self.firsts = np.array([p["words"][0] for p in self.parts], np.uint64)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the given hashes, -1 for unknown words."""
        distinct, where = np.unique(words, return_inverse=True)
        out = np.full(len(distinct), -1, np.int64)
        cuts = np.append(np.searchsorted(distinct, self.firsts), len(distinct))
        for part, start, a, b in zip(self.parts, self.starts, cuts, cuts[1:], strict=False):
            if b > a:
                known, asked = part["words"], distinct[a:b]
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                out[a:b] = np.where(known[at] == asked, at + start, -1)
        return out[where]


@functools.lru_cache(maxsize=1)
def _vocabulary(lines: tuple[str, ...], starts: tuple[int, ...]) -> Vocabulary:
    return Vocabulary(list(lines), list(starts))


def _ranges(keys: np.ndarray, limits: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(range, start, end) of the sorted keys that fall between the limits."""
    cuts = np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])
    for i in np.flatnonzero(np.diff(cuts)):
        yield int(i), int(cuts[i]), int(cuts[i + 1])


_PACKED = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def _packed(keys: np.ndarray, counts: np.ndarray, limits: np.ndarray) -> pa.RecordBatch:
    rows = [(i, keys[a:b].tobytes(), counts[a:b].astype("<u4").tobytes()) for i, a, b in _ranges(keys, limits)]
    return batch(_PACKED, *(zip(*rows, strict=True) if rows else ([], [], [])))


def _unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 1, 2 and more, from how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = (float(x) for x in counts_of_counts)
    if not (n1 and n2):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    usual = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.5]
    return np.array([0.0, *[min(max(d, 0.05), k - 0.05) for k, d in enumerate(usual, 1)]])


@dataclass
class LanguageModel:
    """Where the arrays lie, and the corpus-wide totals."""

    vocabulary: tuple[tuple[str, ...], tuple[int, ...]]
    pairs: tuple[str, ...]
    contexts: tuple[str, ...]
    unigrams: tuple[str, ...]
    train_tokens: int
    types: int
    pair_types: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen: float


class Scorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.words = _vocabulary(*model.vocabulary)
        self.pairs = [shared_arrays.load(line) for line in model.pairs]
        self.contexts = [shared_arrays.load(line) for line in model.contexts]
        self.unigrams = [shared_arrays.load(line) for line in model.unigrams]
        self.starts = np.array(model.vocabulary[1], np.int64)

    def _gather(self, parts: list[dict], limits: np.ndarray, asked: np.ndarray, name: str) -> np.ndarray:
        """Values by word number (sorted), from the files that hold the ranges."""
        out = np.zeros(len(asked), np.float64)
        for i, a, b in _ranges(asked, limits):
            out[a:b] = parts[i][name][asked[a:b] - self.starts[i]]
        return out

    def chances(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text its tokens; per token its count in training and its probability after the one before."""
        model = self.model
        hashes, sizes = tokens(texts)
        cuts = np.cumsum(sizes) - sizes
        if not model.types:
            return sizes, np.zeros(len(hashes)), np.ones(len(hashes))
        number = self.words.numbers(hashes)
        end = self.words.numbers(np.array([END]))[0]
        before = np.concatenate([[end], number[:-1]])
        before[cuts] = end
        known, seen = number >= 0, before >= 0
        distinct, where = np.unique(np.where(known, number, 0), return_inverse=True)
        limits = self.starts[1:]
        count = np.where(known, self._gather(self.unigrams, limits, distinct, "count")[where], 0)
        follow = np.where(known, self._gather(self.unigrams, limits, distinct, "follows")[where], 0)
        off = model.word_discounts[np.minimum(follow, 3).astype(np.int64)]
        chance = np.maximum(follow - off, 0) / model.pair_types + model.unseen / (model.types + 1)
        distinct, where = np.unique(np.where(seen, before, 0), return_inverse=True)
        total = self._gather(self.contexts, limits, distinct, "total")[where]
        left = self._gather(self.contexts, limits, distinct, "left")[where]
        key = np.where(known & seen, (before << 32) | np.maximum(number, 0), -1)
        distinct, where = np.unique(key, return_inverse=True)
        together = np.zeros(len(distinct))
        for i, a, b in _ranges(distinct, limits << 32):
            keys = self.pairs[i]["keys"]
            if len(keys):
                at = np.minimum(np.searchsorted(keys, distinct[a:b]), len(keys) - 1)
                together[a:b] = np.where(keys[at] == distinct[a:b], self.pairs[i]["counts"][at], 0)
        together = together[where]
        own = np.maximum(together - model.pair_discounts[np.minimum(together, 3).astype(np.int64)], 0)
        use = seen & (total > 0)
        chance = np.where(use, (own + left * chance) / np.maximum(total, 1), chance)
        return sizes, count, chance

    def scores(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, base score and model score (log10)."""
        sizes, count, chance = self.chances(texts)
        base = np.log10((count + 1) / (self.model.train_tokens + self.model.types + 1))
        add = functools.partial(np.add.reduceat, indices=np.cumsum(sizes) - sizes)
        return sizes, add((count > 0).astype(np.int64)), add(base), add(np.log10(chance))


def train(df: DataFrame, text: str = "text", tokens_per_group: int = TOKENS_PER_GROUP) -> LanguageModel:
    """Count words and pairs of all texts of ``df`` and store the model in the shared folder."""
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "language-model")
    texts = df.select(utf8(text).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = int(size // 6 // tokens_per_group) + 1
    hash_limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def count_words(batches):
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for _, part in _text_slices(batches):
            found, n = np.unique(tokens(part)[0], return_counts=True)
            keys, counts = add_up(np.concatenate([keys, found]), np.concatenate([counts, n]))
            if len(keys) > HELD_PAIRS:
                yield _packed(keys, counts, hash_limits)
                keys, counts = keys[:0], counts[:0]
        yield _packed(keys, counts, hash_limits)

    def store_words(rows: pa.Table) -> pa.Table:
        keys, counts = add_up(_unpacked(rows["keys"], "<u8"), _unpacked(rows["counts"], "<u4").astype(np.int64))
        line = shared_arrays.save(f"{folder}/words", words=keys, count=counts)
        return pa.table({"part": [rows["part"][0].as_py()], "line": [line], "types": [len(keys)],
                         "tokens": [int(counts.sum())]})

    packed = "part bigint, keys binary, counts binary"
    words = write_and_reload(texts.mapInArrow(count_words, packed).groupBy("part").applyInArrow(
        store_words, "part bigint, line string, types bigint, tokens bigint"), f"{folder}/word-files").orderBy("part").collect()
    types, total = sum(r.types for r in words), sum(r.tokens for r in words)
    starts = tuple(np.cumsum([0, *[r.types for r in words]])[:-1].tolist())
    vocabulary = (tuple(r.line for r in words), starts)
    if not types:
        return LanguageModel(vocabulary, (), (), (), 0, 0, 0, np.zeros(4), np.zeros(4), 1.0)
    if types >= 1 << 31:
        raise ValueError("a pair of word numbers takes 63 bits; this corpus has too many distinct words")
    sent = spark.sparkContext.broadcast(vocabulary)
    number_limits = np.array(starts[1:], np.int64)

    def count_pairs(batches):
        known = _vocabulary(*sent.value)
        end = known.numbers(np.array([END]))[0]
        held, size = [], 0

        def flush():
            keys, counts = add_up(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))
            return _packed(keys, counts, number_limits << 32)

        for _, part in _text_slices(batches):
            hashes, sizes = tokens(part)
            number = known.numbers(hashes)
            before = np.concatenate([[end], number[:-1]])  # a text begins after the end of another
            found, n = np.unique((before << 32) | number, return_counts=True)
            held.append((found, n))
            size += len(found)
            if size > HELD_PAIRS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    pair_counts = texts.mapInArrow(count_pairs, packed)
    merged_schema = pa.schema([("part", pa.int64()), ("line", pa.string()), ("types", pa.int64()),
                               ("n", pa.list_(pa.int64())), ("target", pa.int64()), ("keys", pa.binary()),
                               ("counts", pa.binary())])

    def store_pairs(rows: pa.Table) -> pa.Table:
        keys, counts = add_up(_unpacked(rows["keys"], "<i8"), _unpacked(rows["counts"], "<u4").astype(np.int64))
        part = rows["part"][0].as_py()
        line = shared_arrays.save(f"{folder}/pairs", keys=keys, counts=counts.astype("<u4"))
        n = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        follows, times = np.unique(keys & 0xFFFFFFFF, return_counts=True)
        out = _packed(follows, times, number_limits).to_pylist()
        return pa.Table.from_pylist([{"part": part, "line": line if k == 0 else None, "types": len(keys) if k == 0 else 0,
                                      "n": n if k == 0 else None, "target": r["part"], "keys": r["keys"],
                                      "counts": r["counts"]} for k, r in enumerate(out)], merged_schema)

    merged = write_and_reload(
        pair_counts.groupBy("part").applyInArrow(store_pairs, "part bigint, line string, types bigint, n array<bigint>, "
                                                 "target bigint, keys binary, counts binary"), f"{folder}/pair-files")
    pairs = merged.where("line is not null").select("part", "line", "types", "n").orderBy("part").collect()
    pair_discounts = discounts(np.sum([r.n for r in pairs], axis=0))

    def store_unigrams(rows: pa.Table) -> pa.Table:
        """How many different words come before each word of a range."""
        part = rows["target"][0].as_py()
        keys, times = add_up(_unpacked(rows["keys"], "<i8"), _unpacked(rows["counts"], "<u4").astype(np.int64))
        count = shared_arrays.load(words[part].line)["count"]
        follows = np.zeros(len(count), np.int64)
        follows[keys - starts[part]] = times
        line = shared_arrays.save(f"{folder}/unigrams", count=count, follows=follows)
        return pa.table({"part": [part], "line": [line], "n": pa.array([[int((follows == k).sum()) for k in (1, 2, 3, 4)]]),
                         "more": [int((follows >= 3).sum())]})

    def store_contexts(batches):
        """Totals and left-over mass of the contexts, beside their pairs."""
        for rows in batches:
            for part, line in zip(rows["part"].to_pylist(), rows["line"].to_pylist(), strict=True):
                found, size = shared_arrays.load(line), words[part].types
                context = (found["keys"] >> 32) - starts[part]
                counts = found["counts"].astype(np.int64)
                total = np.bincount(context, counts, size)
                left = np.bincount(context, pair_discounts[np.minimum(counts, 3)], size)
                out = shared_arrays.save(f"{folder}/contexts", total=total.astype("<f8"), left=left.astype("<f4"))
                yield batch(pa.schema([("part", pa.int64()), ("line", pa.string())]), [part], [out])

    unigrams = write_and_reload(merged.select("target", "keys", "counts").groupBy("target").applyInArrow(
        store_unigrams, "part bigint, line string, n array<bigint>, more bigint"), f"{folder}/unigram-files") \
        .orderBy("part").collect()
    contexts = write_and_reload(merged.where("line is not null").select("part", "line")
                                .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
                                .mapInArrow(store_contexts, "part bigint, line string"), f"{folder}/context-files") \
        .orderBy("part").collect()
    pair_types, n = sum(r.types for r in pairs), np.sum([r.n for r in unigrams], axis=0)
    word_discounts = discounts(n)
    unseen = (word_discounts[1:] @ [n[0], n[1], sum(r.more for r in unigrams)]) / pair_types
    return LanguageModel(vocabulary, tuple(r.line for r in pairs), tuple(r.line for r in contexts),
                         tuple(r.line for r in unigrams), total, types, pair_types, pair_discounts, word_discounts,
                         float(unseen))


def score(df: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: key, n_tokens, n_known, base_score (add-one unigrams) and score, both log10."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("key", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])

    def run(batches):
        scorer = None
        for rows, texts in _text_slices(batches):
            scorer = scorer or Scorer(shared.value)
            yield batch(schema, rows["key"], *scorer.scores(texts))

    return keyed_texts(df, key, text).select(F.col("key").cast("long").alias("key"), "text") \
        .mapInArrow(run, "key bigint, n_tokens bigint, n_known bigint, base_score double, score double") \
        .withColumnRenamed("key", key)
