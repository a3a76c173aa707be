"""Text operators against brute force, round trips and held-out accuracy on small made-up rows."""

import hashlib
import random
import time
from fractions import Fraction

import numpy as np
import pytest

from larder.llm import byte_bpe, decontamination, embedding_dedup, html_extraction, language_id, language_model, \
    ngram_join, suffix_dedup, warc
from larder.llm.html_blocks import blocks_of
from larder.llm.labelled_pages import labelled_pages
from larder.sinks import run_folder

DOCS = "doc_id long, text string, lang string, component string"


def texts(count=60, seed=1):
    """Invented sentences; some rows repeat or extend earlier ones, some are null, empty or blank."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeilnorst", k=r.randint(2, 8))) for _ in range(400)]
    out = [None, "", " \n\t", "One", "it's  'll x", "é" * 700]
    while len(out) < count:
        if r.random() < 0.4:
            old = (r.choice(out[6:] or ["a b c"])).split()
            old[r.randrange(len(old))] = r.choice(words)
            out.append(" ".join(r.choices(words, k=r.randint(0, 2)) + old))
        else:
            out.append(" ".join(r.choices(words, k=r.randint(1, 120))))
    return out + out[-3:]


def frame(spark, rows):
    # The column "component" checks that names used inside an operator don't clash with the table's.
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(rows)], DOCS)


def test_repeated_strings_match_brute_force(spark):
    rows, size = texts(), 60
    data = [(t or "").encode() for t in rows]
    starts = {}
    for d in data:
        for i in range(len(d) - size + 1):
            starts[d[i:i + size]] = starts.get(d[i:i + size], 0) + 1
    expected = {}
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            if starts[d[i:i + size]] > 1:
                gone[i:i + size] = True
        if gone.any():
            expected[d] = (int(gone.sum()), np.frombuffer(d, np.uint8)[~gone].tobytes())
    df = frame(spark, rows)
    keys = {(r.k1, r.k2): (r.text or "").encode() for r in df.select(*suffix_dedup.text_keys(), "text").collect()}
    found = suffix_dedup.repeated_strings(df, window=size, chunk_bytes=2000, names_per_group=300).collect()
    assert {keys[r.k1, r.k2]: (r.n_removed, bytes(r.kept)) for r in found} == expected
    assert suffix_dedup.repeated_strings(df.limit(0), window=size).count() == 0


def brute_links(sets, limit):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= limit * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("words,limit", [(3, "0.9"), (5, "0.8")])
def test_similar_groups_match_brute_force(spark, words, limit):
    rows = texts(90, 5)
    sets = [set(ngram_join.shingles((t or "").encode(), words).tolist()) for t in rows]
    found = ngram_join.similar_groups(frame(spark, rows), words, limit, block_members=500).collect()
    assert [r.component_id for r in sorted(found)] == brute_links(sets, Fraction(limit))
    assert [r.n_shingles for r in sorted(found)] == [len(s) for s in sets]


def test_parts_agree_for_every_pair_that_links():
    r, scheme = np.random.default_rng(2), ngram_join.Partition(Fraction("0.9"))
    for size in (1, 5, 19, 40, 300, 2000):
        for _ in range(20):
            a = r.integers(1, 2**63, size, dtype=np.uint64)
            b = np.append(a[size // 20:], r.integers(1, 2**63, size // 25, dtype=np.uint64))
            if len(np.intersect1d(a, b)) >= 0.9 * len(np.union1d(a, b)):
                assert len(np.intersect1d(scheme.signatures(np.unique(a)), scheme.signatures(np.unique(b))))


def test_min_hashes_bring_long_similar_texts_together(spark):
    rng = random.Random(5)
    rows = []
    for first in range(0, 40, 2):
        words = [str(rng.random()) for _ in range(900)]
        changed = words.copy()
        for at in range(10, 900, 90 if first % 4 else 15):
            changed[at] = "x"
        rows += [" ".join(words), " ".join(changed)]
    sets = [ngram_join.shingles(t.encode(), 5) for t in rows]
    limit = Fraction("0.8")
    bands = ngram_join.Bands(limit, 1e-12)
    assert all(len(ngram_join.Partition(limit, bands).signatures(s)) == bands.count for s in sets)
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_groups(frame(spark, rows), miss=1e-12).collect()}
    for a in range(0, 40, 2):
        common, union = len(np.intersect1d(sets[a], sets[a + 1])), len(np.union1d(sets[a], sets[a + 1]))
        assert found[a] == a and found[a + 1] == (a if common * 5 >= union * 4 else a + 1)
    assert len(set(found.values())) == 30


def test_language_model_adds_up(spark):
    df = frame(spark, texts(40))
    scorer = language_model.Scorer(language_model.train(df))
    vocabulary = sorted({w for t in texts(40) for w in (t or "").lower().split()})
    for context in [*vocabulary[:3], "unseen"]:
        # The second token after the context: every known word, the end of the text, and any other word.
        after = [scorer.chances([f"{context} {w}".encode()])[2][1] for w in [*vocabulary, "unseen"]]
        assert sum(after) + scorer.chances([context.encode()])[2][1] == pytest.approx(1)
    empty = language_model.score(df, language_model.train(df.limit(0))).collect()
    assert all(r.n_known == 0 and r.score == 0 for r in empty)


def test_contaminated_passages(spark):
    item = "The quick, brown fox jumps over the lazy dog near river banks"
    bench = spark.createDataFrame([(7, item), (7, item), (8, "Two words"), (9, None), (None, "odd one")],
                                  "item_id long, text string")
    rows = ["x THE quick brown-fox jumps over the lazy dog near! y", "two  WORDS two words", "quick brown fox", None, ""]
    df = frame(spark, rows)
    found = df.select("doc_id", decontamination.find_windows(df, decontamination.benchmark_windows(bench)).alias("f"))
    got = {r.doc_id: r.f for r in found.collect()}
    assert (got[0].n_words, got[0].n_hit, got[0]["items"]) == (12, 10, ["7"])
    assert rows[0][got[0].starts[0]:got[0].ends[0]] == rows[0][2:-3]
    assert (got[1].n_hit, got[1]["items"]) == (4, ["8"]) and [got[i].n_hit for i in (2, 3, 4)] == [0, 0, 0]


def test_byte_bpe_equals_the_tokenizer_library(spark):
    tiktoken, ranks = pytest.importorskip("tiktoken"), byte_bpe.read_rank_file()
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.load_ranks(ranks), special_tokens={})
    r = random.Random(4)
    rows = texts() + ["".join(r.choices(["'", " ", "\n", "s", "re", "ll", "é", "1", "!", "日", "😀"], k=12)) for _ in range(500)]
    found = byte_bpe.decode(byte_bpe.encode(frame(spark, rows), ranks), ranks).collect()
    for row in found:
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == known.encode_ordinary(rows[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (rows[row.doc_id] or "")


def test_language_is_found_and_letterless_text_rejected(spark):
    r = random.Random(3)
    rows = [(i, " ".join("".join(r.choices("abcde" if i % 2 else "vwxyz", k=5)) for _ in range(20)), "ab"[i % 2]) for i in range(200)]
    df = spark.createDataFrame(rows + [(900, None, None), (901, "12 !", "a"), (902, "", None)], "doc_id long, text string, lang string")
    found = {x.doc_id: x.p for x in df.select("doc_id", language_id.predict(
        df, language_id.learn(df.where("doc_id < 100"))).alias("p")).collect()}
    assert all(found[i].lang == "ab"[i % 2] for i in range(100, 200))
    assert all(found[i].lang == "und" and found[i].score == 0 and not found[i].accepted for i in (900, 901, 902))


def test_unlearnt_languages_are_rejected(spark):
    # Made-up languages: each has its own 60 words; "c" and random letters are never learnt.
    r = random.Random(6)
    words = {k: ["".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(60)]
             for k, letters in (("a", "aeilmnorst"), ("b", "aeghknrtuw"), ("c", "aijklopsuy"))}
    rows = [(i, " ".join(r.choices(words["abc"[i % 3]], k=40)), "abc"[i % 3]) for i in range(1800)]
    rows += [(i, " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(40)), "-") for i in range(1800, 2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(df.where("doc_id < 1200 and lang in ('a', 'b')"))
    found = df.where("doc_id >= 1200").select("lang", language_id.predict(df, model)["accepted"].alias("accepted")).collect()
    share = {k: np.mean([x.accepted for x in found if x.lang == k]) for k in "abc-"}
    assert min(share["a"], share["b"]) > 0.97 and max(share["c"], share["-"]) < 0.1


def test_copies_neither_crowd_out_nor_enlarge_the_language_sample(spark):
    rows = [(f"text number {i}", "a") for i in range(40)] + [(t, "a") for t in ("copy one", "copy two") for _ in range(2000)]
    found = language_id.labelled_examples(spark.createDataFrame(rows, "text string, lang string"), 42, "text", "lang")
    assert len(found) == 2 * 42


def test_main_text_on_unseen_layouts():
    field = html_extraction.train(labelled_pages())
    right = total = 0
    for page in labelled_pages(200, seed=77):
        blocks, labels = html_extraction.labelled_blocks(page)
        total += len(labels)
        right += sum(a == b for a, b in zip(labels, field.decode(blocks), strict=True))
    assert right / total > 0.98
    page = "<nav><a href='#'>Menu</a></nav><article><h1>A &amp; B</h1><p>One <b>two</b><br>three.<p>Four.</article><script>x</script>"
    assert html_extraction.main_text(page, field) == "A & B\nOne two three.\nFour."
    assert html_extraction.main_text("", field) == ""


def test_archives_return_every_page(spark):
    pages = [(1, "u", "a" * 5000), (2, "u", "a" * 5000), (3, None, None), (4, "w", ""), (5, "x", "é\r\n\r\n0\r\n\r\n"), (5, "x", "é\r\n\r\n0\r\n\r\n"),
             (None, "n", "lonely")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(warc.choose_responses(warc.pages_of(df)), run_folder(spark, "test"), segment_bytes=700, file_bytes=900)
    rows = warc.reassemble(warc.read_segments(files)).collect()
    got = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    assert got == [(0, "response", None, 6), (1, "revisit", 2, 5000), (2, "response", None, 5000), (3, "revisit", 4, 0),
                   (4, "response", None, 0), (5, "response", None, 11), (5, "response", None, 11)]
    assert {hashlib.sha1(bytes(r.payload)).digest() for r in rows if r.page_id == 2} == {hashlib.sha1(b"a" * 5000).digest()}


def test_near_duplicate_vectors(spark):
    r = np.random.default_rng(5)
    base = r.normal(size=(150, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    other = r.normal(size=base.shape)
    other -= (other * base).sum(axis=1)[:, None] * base
    other /= np.linalg.norm(other, axis=1)[:, None]
    close = 0.935 * base + np.sqrt(1 - 0.935 ** 2) * other  # just above the threshold
    vectors = [*base, *close, base[0]]
    odd = [None, [0.0] * 32, [None] * 32, [float("nan")] * 32]
    rows = [(i, None if v is None else list(map(lambda x: None if x is None else float(x), v)), 1) for i, v in enumerate([*vectors, *odd])]
    df = spark.createDataFrame([*rows, (999, rows[0][1], None)], "vec_id long, embedding array<double>, label int")
    found = {x.vec_id: x for x in embedding_dedup.near_duplicates(df, block=8).collect()}
    assert np.mean([found[i + 150].component_id == i for i in range(150)]) >= 0.9
    assert found[300].component_id == 0 and found[0].n_links >= 1
    assert all(found[i].n_links == 0 and found[i].kept for i in (301, 302, 303, 304, 999))


@pytest.mark.parametrize("page,found", [
    ('<p>One <svg class="i"/>two.</p><p>Three.</p>', ["One two.", "Three."]),
    ("<p title=Bob's>Third isn't lost.</p>", ["Third isn't lost."]),
    ('<p>a<img alt="5" tall" src=x>b</p>', ["ab"]),
    ("<p>a<select><option>1<option>2</select>b</p><select><p>c", ["ab", "c"]),
    ("<template>x<template>y</template>z</template><p>a</p>", ["a"]),
    ("<p>a<svg><path d='M'/><text>x</text></SVG >b", ["ab"]),
    ("<p>1 < 2 <3 &lt;b&gt; </p><!-- <p>x --><p>c<!-->d", ["1 < 2 <3 <b>", "cd"]),
    ("<P CLASS='a>b'>a<script>'<p>x'</script >b<br>c</P>d</>e", ["ab c", "de"]),
    ('<p a="1>one</p><p>two</p>', ["one", "two"]),
    ("<p>a<b", ["a<b"]), ("", []), ("<", ["<"]), ("a<style>b", ["a"]),
])
def test_broken_markup_keeps_its_text(page, found):
    assert [b.text for b in blocks_of(page)] == found


@pytest.mark.parametrize("piece", ["<a ", "<", "</ ", '<a ="', "<a =\"'", "<!-", "<p a='>", "<svg>", "<select/>", "<title", "&", "<b>"])
def test_long_broken_pages_take_seconds(piece):
    began = time.monotonic()
    blocks_of(piece * (1_000_000 // len(piece)))
    blocks_of(piece * (1_000_000 // len(piece)) + ">")
    assert time.monotonic() - began < 20


def test_signs_and_digits_are_no_letters(spark):
    model = language_id.learn(frame(spark, texts(40, 2)))
    df = spark.createDataFrame([("½ ² ① 5",), ("ß",), (None,), ("",)], "text string")
    found = df.select(language_id.predict(df, model).alias("p")).collect()
    assert [r.p.lang for r in found] == ["und", "x", "und", "und"]
