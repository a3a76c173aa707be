"""Importance resampling against a plain computation, on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from larder.llm import importance_resampling as sampling
from tests.llm.test_text_operators import frame, texts


def features(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def plain(rows, target, percent, least_words, longest, buckets):
    s, t = (Counter(b for x in side for b in features(x, longest, buckets)[1]) for side in (rows, target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)}
    out = {}
    for i, text in enumerate(rows):
        words, found = features(text, longest, buckets)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in out if out[i][0] >= least_words), key=lambda i: (-out[i][3], i))
    rank = {i: n + 1 for n, i in enumerate(able[:percent * len(able) // 100])}
    return {i: (*x[1:], rank.get(i)) for i, x in out.items()}


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 97)])
def test_draw_matches_plain_computation(spark, longest, buckets):
    rows = texts(80, 6) + ["ÅB åb c-d_e", "w" * 3000, "a b " * 20_000]
    target = [*rows[20:30], None, ""]
    found = sampling.resample(frame(spark, rows), frame(spark, target), percent=35, least_words=4, longest=longest, buckets=buckets)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain(rows, target, 35, 4, longest, buckets)


def test_empty_tables(spark):
    df = frame(spark, texts(10, 3))
    assert sampling.resample(df.limit(0), df).count() == 0
    assert {r.weight for r in sampling.resample(df, df.limit(0), buckets=1).collect()} == {0}
    twice = sampling.resample(df.union(df).selectExpr("cast(null as bigint) doc_id", "text"), df, percent=100, least_words=1)
    ranks = [r["rank"] for r in twice.collect() if r["rank"]]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_head_holds_the_frequent_words_and_changes_nothing(spark):
    rows = ["the cat sat on the mat", "the dog sat on " + "x" * 100] * 5
    df = frame(spark, rows)
    small, large = (sampling.learn_features(df, longest=2, buckets=50, head=n) for n in (8, 1000))
    assert set(small.words) == {b"the", b"sat", b"on"} and (b"sat", b"on") in small.pairs
    assert len(large.words) == 6  # the long word stays outside
    assert np.array_equal(sampling.bucket_totals(df, small), sampling.bucket_totals(df, large))
