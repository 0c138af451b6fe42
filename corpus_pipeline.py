"""Clean and mix a training corpus: each stage works on what the one before it kept.

    run(spark, data_dir)

reads ``documents``, ``labels`` and ``benchmark`` from ``data_dir``, writes the result of
every stage to a new folder on shared storage and returns the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhreach.llm import contamination, mixing, near_duplicates, quality, secrets, selection
from hhreach.sources.sinks import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is unlike every good labelled one; null and empty texts stay."""
    return quality.keep_good(docs, quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of repeated rows.

    Null and empty texts have no near copies; only rows equal in id and text count as repeated.
    """
    rows = selection.number_rows(docs)
    if not rows.groupBy("row_id").count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates(["row_id"])
    groups = near_duplicates.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    return selection.without_rows(rows, groups.where(~F.col("kept")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null and empty texts stay."""
    rows = selection.number_rows(docs)
    found = contamination.contamination(rows.select(F.col("row_id").alias("doc_id"), "row.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return selection.without_rows(rows, found.where("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in all texts by a mark; null texts stay null."""
    return secrets.redact(docs, secrets.fit_model(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how often and in which order each document is read; null and empty texts are read once or more too."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the planned corpus.

    Further columns of ``documents``, whatever their names, stay as they are, but for those that
    the last stage adds.  An empty table gives an empty corpus.
    """
    folder = scratch_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
