"""Removal of common lines against its SQL and a plain count, on small made-up rows."""

from collections import Counter

from larder.llm import jobs, line_dedup
from tests.compare import assert_same, duckdb_result

MENU, SIGN = "\tHome | About\r", "Best regards, ÅSA"


def expected(rows, least):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    split = [(t or "").split("\n") for t in rows]
    held = Counter(k for lines in split for k in {key(line) for line in lines} if k)
    return [(len(lines), "\n".join(x for x in lines if held[key(x)] < least)) for lines in split]


def test_common_lines_go_in_every_document(spark):
    rows = [None, "", "\n\n", "home | about", f"{MENU}\nOwn line\n{SIGN}", f"x\n{MENU}\n{MENU}\n\nx", "Best regards, åsa",
            " home | about"] + [f"{MENU.upper()}\nrow {i % 4}\n{SIGN if i % 2 else ''}" for i in range(12)] + ["long\n" * 5000]
    df = spark.createDataFrame([(i // 2, t, "taken") for i, t in enumerate(rows)], "doc_id long, text string, n_lines string")
    for batches, fan in ((1, 3), (7, 2)):
        found = line_dedup.without_common_lines(df, least=5, batches=batches, fan=fan).collect()
        assert sorted((r.text or "", r.n_lines, r.kept) for r in found) == \
            sorted((t or "", n, kept) for t, (n, kept) in zip(rows, expected(rows, 5), strict=True))
        assert all(r.n_dropped == r.n_lines - len(r.kept.split("\n")) or not r.kept for r in found)
    assert line_dedup.without_common_lines(df.limit(0)).count() == 0
    assert not [t for t in spark.catalog.listTables() if "line_runs" in t.name]


def test_compaction_leaves_few_runs_and_all_counts(spark):
    runs = line_dedup.SortedRuns(spark, least=100, fan=2, buckets=3)
    try:
        for number in range(7):
            runs.add(spark.range(5).selectExpr("id as k1", "id as k2", f"{number + 1} * 1L as n"))
        assert [len(level) for level in runs.levels] == [1, 1, 1]
        assert {r.n for r in runs._total(runs._tables()).collect()} == {28}
        # A key that one run knows as common is left out of later batches.
        runs.least = 10
        runs.add(spark.range(9).selectExpr("id as k1", "id as k2", "1L as n"))
        assert {(r.k1, r.n) for r in runs._total(runs._tables()).collect()} == {(k, 28) for k in range(5)} | {(k, 1) for k in range(5, 9)}
    finally:
        runs.close()


def test_job_matches_sql(spark, root):
    assert_same(jobs.common_line_removal(spark, root), duckdb_result(root, jobs.COMMON_LINE_REMOVAL_SQL))
