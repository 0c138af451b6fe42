"""Corpus jobs over a folder of Parquet tables, one function of (spark, data_dir) each.

The folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hhreach.llm import (archives, contamination, extraction, licenses, merkle, mixing, near_duplicates, quality, rules, search,
                         secrets, toxicity)
from hhreach.sources.sinks import scratch_path

#: Probability from which a document is reported as toxic.
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and return the records read back from them."""
    directory = scratch_path(spark, "web-archive")
    archives.write_archive(_table(spark, data_dir, "pages"), directory)
    return archives.read_archive(spark, directory)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without a held-out third of the ids."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = toxicity.fit_toxicity(documents, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "passages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document, whether it is good enough to keep, and a resampled half of the corpus."""
    documents = _table(spark, data_dir, "documents")
    model = quality.fit_quality(documents, _table(spark, data_dir, "labels"))
    return quality.resample(quality.score_quality(documents, model))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, data_dir, "pages")
    return extraction.extract_text(pages, extraction.learn_weights(pages))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those that patterns find."""
    documents = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(documents, secrets.fit_model(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select("doc_id", count(secrets.ASSIGN).alias("n_assign"), count(secrets.ACCESS).alias("n_access"),
                        count(secrets.HEX).alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != secrets.RANDOM)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and in which order every document is read under the temperature mixture."""
    return mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source")).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, and the items they come from."""
    found = contamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "items", "near_items")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy, and how alike they are."""
    return merkle.compare_with_edits(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next", "edited_paragraphs")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.find_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id", F.array_distinct(F.col("matches.license")).alias("licenses"), "matches")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals of every document and whether it passes the rules of its language and source."""
    return rules.apply_rules(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that rank highest for every benchmark item."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
