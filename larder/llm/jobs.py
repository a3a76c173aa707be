"""Runs the text operators over the corpus tables of one folder: ``job(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import byte_bpe, chunk_dedup, decontamination, embedding_dedup, html_extraction, importance_resampling, \
    labelled_pages, language_id, language_model, line_dedup, ngram_join, suffix_dedup, warc
from larder.llm.arrays import utf8
from larder.sinks import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def _fold(key: str, folds: int) -> Column:
    """A row's fold, from the checksum of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is never learnt from."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = language_id.learn(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"),
                            language_id.predict(documents, model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of which items."""
    documents = _table(spark, root, "documents")
    windows = decontamination.benchmark_windows(_table(spark, root, "benchmark"))
    found = documents.select("doc_id", decontamination.find_windows(documents, windows).alias("found"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"),
                        F.arrays_zip("found.starts", "found.ends").alias("passages"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = byte_bpe.read_rank_file()
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, root, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, root, "pages")
    field = html_extraction.train(labelled_pages.labelled_pages())
    return pages.select("page_id", "url", html_extraction.extract(pages, field).alias("text")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to WARC archives and returns what a reader finds in them."""
    pages = warc.choose_responses(warc.pages_of(_table(spark, root, "pages")))
    files = warc.write_archives(pages, run_folder(spark, "archives"))
    return warc.reassemble(warc.read_segments(files)) \
        .select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def repeated_chunk_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and which documents hold those first.

    A copy of a whole document loses everything; rows that repeat an id with its text are no copies.
    """
    documents = _table(spark, root, "documents")
    cut = chunk_dedup.repeated_chunks(documents) \
        .select("k1", "k2", "id", "n_removed", "n_spans", "holders", F.sha2("kept", 256).alias("kept_sha256"))
    whole = documents.select("doc_id", *suffix_dedup.text_keys(), F.length(utf8("text")).cast("long").alias("n_bytes"),
                             F.sha2(utf8("text"), 256).alias("sha"))
    copy = F.col("kept_sha256").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("id"))
    return whole.join(cut, ["k1", "k2"], "left").select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
        F.when(copy, F.array("id")).otherwise(F.coalesce("holders", F.array().cast("array<bigint>"))).alias("first_held_by"))


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in strings of 400 bytes that start elsewhere too."""
    documents = _table(spark, root, "documents")
    cut = suffix_dedup.repeated_strings(documents) \
        .select("k1", "k2", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    whole = documents.select("doc_id", *suffix_dedup.text_keys(), F.length(utf8("text")).cast("long").alias("n_bytes"),
                             F.sha2(utf8("text"), 256).alias("sha"))
    return whole.join(cut, ["k1", "k2"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "sha").alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_groups(_table(spark, root, "documents"), words=3, similarity="0.9")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicates(_table(spark, root, "embeddings"), cosine=0.93)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model that never learns from a seventh of the ids."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(_fold("doc_id", 7) == 2, F.lit(False))
    model = language_model.train(documents.where(~held_out))
    return language_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draws a tenth of the longer documents, those with the benchmark's vocabulary being likelier."""
    return importance_resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more share."""
    return line_dedup.without_common_lines(_table(spark, root, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


# What common_line_removal returns.
COMMON_LINE_REMOVAL_SQL = """
with texts as (select row_number() over () as doc, doc_id, string_split(coalesce(text, ''), chr(10)) as lines from documents),
lines as (select doc, doc_id, unnest(lines) as line, unnest(range(len(lines))) as place from texts),
keyed as (
  select *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
  from lines),
common as (select key from keyed where key <> '' group by key having count(distinct doc) >= 10)
select k.doc_id, count(*) as n_lines, count(c.key) as n_dropped,
       sha256(coalesce(string_agg(k.line, chr(10) order by k.place) filter (where c.key is null), '')) as kept_sha256
from keyed k left join common c using (key)
group by k.doc, k.doc_id
"""
