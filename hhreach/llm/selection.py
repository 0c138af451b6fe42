"""Choosing rows for training, and removing rows without moving texts where the removed ones are few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.sources.sinks import cut_lineage

#: Ids sent to every task at most, about 50 MB there; more ids are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _small(ids: DataFrame) -> DataFrame:
    ids = cut_lineage(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def number_rows(documents: DataFrame) -> DataFrame:
    """Rows of ``documents`` (doc_id, text) as ``row``, with a ``row_id`` that only rows equal in both share.

    It is the doc_id where that belongs to one text.  Other rows get a number made from id
    and text, above usual ids, so that the order of ids stays as it is.  Rows travel whole,
    so columns of any name stay as they are.
    """
    content = F.xxhash64("doc_id", "text", F.col("doc_id").isNull(), F.col("text").isNull())
    shared = _small(documents.where("doc_id is not null").groupBy("doc_id").agg(F.min(content).alias("low"), F.max(content).alias("high"))
                             .where("low != high").select(F.col("doc_id").alias("shared")))
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"), content.alias("content"))
    own = F.col("row.doc_id").isNotNull() & F.col("shared").isNull()
    return (rows.join(shared, rows["row.doc_id"] == shared["shared"], "left")
                .select("row", F.when(own, F.col("row.doc_id").cast("long"))
                                .otherwise(F.shiftrightunsigned("content", 2) + F.lit(2**62)).alias("row_id")))


def without_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents of numbered ``rows`` whose row_id is not among the doc_id of ``ids``."""
    ids = _small(ids.select(F.col("doc_id").alias("removed")).distinct())
    return rows.join(ids, rows["row_id"] == ids["removed"], "left_anti").select("row.*")


def sample_rows(table: DataFrame, key: str, size: int, seed: int = 3) -> DataFrame:
    """About ``size`` rows of ``table``, or all if it has no more, chosen by a hash of ``key``.

    The choice is the same in every run and made where the rows are read.  Rows that share a
    key are chosen together, so at most twice ``size`` rows are returned.
    """
    share = size / max(table.count(), 1)
    if share >= 1:
        return table
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2**53))
    return table.where(uniform < share).limit(2 * size)
