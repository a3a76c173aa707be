"""Removal of repeated chunks against a plain replay, on small made-up rows."""

import random

import numpy as np

from larder.llm import chunk_dedup, jobs
from larder.llm.suffix_dedup import text_keys
from larder.sinks import run_folder
from tests.llm.test_text_operators import frame, texts


def pieces(raw):
    ends = chunk_dedup.chunk_ends(np.frombuffer(raw, np.uint8))
    return [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def replay(rows, least_run):
    """Goes through the distinct texts by id and drops runs of chunks seen before."""
    seen, left = set(), {}
    for raw in dict.fromkeys((t or "").encode() for t in rows):
        kept, run = [], []
        for piece in [*pieces(raw), None]:
            if piece in seen:
                run.append(piece)
                continue
            if sum(map(len, run)) < least_run:
                kept += run
            run = []
            if piece is not None:
                kept.append(piece)
                seen.add(piece)
        left[raw] = b"".join(kept)
    return left


def test_repeated_chunks_match_a_replay(spark):
    r = random.Random(8)
    passage = " ".join(str(r.random()) for _ in range(15))
    rows = texts(80, 3) + [f"{i} {passage[:i * 9]} {passage} end {i}" for i in range(9)] + ["ab " * 400, None, passage * 3]
    df = frame(spark, rows)
    keys = {(x.k1, x.k2): (x.text or "").encode() for x in df.select(*text_keys(), "text").collect()}
    found = {keys[x.k1, x.k2]: x for x in chunk_dedup.repeated_chunks(df, least_run=60, block_bytes=3000).collect()}
    expected = replay(rows, 60)
    assert {t: bytes(x.kept) for t, x in found.items() if x.n_removed} == {t: k for t, k in expected.items() if k != t}
    for text, row in found.items():
        same = [i for i, t in enumerate(rows) if (t or "").encode() == text]
        assert row.id == same[0] and row.n_removed == len(text) - len(row.kept)
        assert bool(row.n_removed) == bool(row.holders) == bool(row.n_spans)
        assert row.n_removed or len(same) > 1
    assert chunk_dedup.repeated_chunks(df.limit(0)).count() == 0


def test_an_insertion_changes_only_the_chunks_around_it():
    r = random.Random(2)
    raw = " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(2000)).encode()
    before, after = pieces(raw), pieces(raw[:5000] + b"inserted" + raw[5000:])
    assert b"".join(before) == raw and len(set(after) - set(before)) < 10
    assert all(len(p) <= chunk_dedup.MOST_CHUNK for p in pieces(bytes(5000)))


def test_rows_without_ids_and_with_equal_ids(spark):
    r = random.Random(4)
    a, b = (" ".join(str(r.random()) for _ in range(20)) for _ in range(2))
    df = spark.createDataFrame([(None, a), (None, a), (5, b), (5, b + a), (5, b)], "doc_id long, text string")
    found = chunk_dedup.repeated_chunks(df).collect()
    assert sum(x.n_removed for x in found) > len(b) + len(a) - 200
    # Texts without an id come last, so the one with an id holds the passage.
    assert [x.holders for x in found if x.id is None] == [[5]]


def test_copies_of_short_texts_are_found(spark):
    df = spark.createDataFrame([(3, "Thank you."), (8, "Thank you."), (9, "Thank you!"), (5, "Thank you."), (6, ""), (7, "")],
                               "doc_id long, text string")
    found = chunk_dedup.repeated_chunks(df).collect()
    assert [(x.id, x.n_removed, bytes(x.kept)) for x in found] == [(3, 0, b"Thank you.")]
    folder = run_folder(spark, "test")
    df.write.parquet(f"{folder}/documents.parquet")
    rows = {x.doc_id: (x.n_removed, x.first_held_by) for x in jobs.repeated_chunk_removal(spark, folder).collect()}
    assert rows == {3: (0, []), 5: (10, [3]), 6: (0, []), 7: (0, []), 8: (10, [3]), 9: (0, [])}
