"""Finds benchmark questions and answers inside a corpus.

All windows of consecutive benchmark words go into one Aho-Corasick automaton, and every
text is scanned once in normalised form (lower-case words joined by one space).  Matches
are mapped back to word numbers and to byte offsets of the original text.

Null, empty and word-less texts have no words and no hits.  Benchmark items without words
match nothing; an item without an id still marks words but isn't listed.  Repeated items
count once.  The benchmark is sent to the workers, so its size is checked first.
"""

from __future__ import annotations

import functools
import pickle

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import runs_of, utf8

MAX_BENCHMARK_BYTES = 64 << 20
# Letters A-Z become lower case; ASCII characters that are neither letter nor digit separate words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

FOUND = "struct<n_words: bigint, n_hit: bigint, items: array<string>, starts: array<bigint>, ends: array<bigint>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def windows_of(items: list[tuple[str | None, bytes]], window: int) -> dict[str, tuple[int, tuple[str, ...]]]:
    """Every window with its word count and the ids of its items; a short item is one window."""
    found: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            found.setdefault(b" ".join([b"", *part, b""]), (len(part), set()))[1].add(item)
    return {k.decode("latin-1"): (n, tuple(sorted(ids - {None}))) for k, (n, ids) in found.items()}


@functools.lru_cache(maxsize=1)
def _automaton(windows: bytes) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for text, value in pickle.loads(windows).items():
        machine.add_word(text, value)
    machine.make_automaton()
    return machine


def scan(text: bytes, machine: ahocorasick.Automaton) -> tuple[int, int, list[str], list[int], list[int]]:
    """Words, hit words, matched items, and the byte ranges of the hit passages."""
    words = words_of(text)
    if not words or not len(machine):
        return len(words), 0, [], [], []
    normal = b" ".join([b"", *words, b""])
    matches = list(machine.iter(normal.decode("latin-1")))
    if not matches:
        return len(words), 0, [], [], []
    blanks = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in matches])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [n for _, (n, _) in matches], 1)
    np.add.at(change, last, -1)
    hit = np.cumsum(change[:-1]) > 0
    begin, end = runs_of(np.frombuffer(text.translate(_NORMAL), np.uint8) != 32)
    first, behind = runs_of(hit)
    items = sorted({i for _, (_, ids) in matches for i in ids})
    return len(words), int(hit.sum()), items, begin[first].tolist(), end[behind - 1].tolist()


def benchmark_windows(benchmark: DataFrame, window: int = 10, item: str = "item_id", text: str = "text",
                      max_bytes: int = MAX_BENCHMARK_BYTES) -> bytes:
    """The windows of a benchmark table whose total size is at most ``max_bytes``."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), utf8(text).alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes; the automaton takes {max_bytes} at most")
    return pickle.dumps(windows_of([(r.item, bytes(r.text)) for r in rows.collect()], window))


def find_windows(df: DataFrame, windows: bytes, text: str = "text") -> Column:
    """A struct column (see ``FOUND``) for the texts of ``df``; the other columns stay as they are."""
    shared = df.sparkSession.sparkContext.broadcast(windows)

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        machine = _automaton(shared.value)
        columns = zip(*[scan(t.as_py(), machine) for t in texts], strict=True) if len(texts) else [[]] * 5
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND, strict=True)],
                                          fields=list(_FOUND))

    return found(utf8(text))
