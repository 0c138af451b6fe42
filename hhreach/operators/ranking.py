"""Exact ranks and top-k over large inputs without a single-partition window.

Both helpers first collapse the input to its distinct sort keys with a
count, so a key repeated by a third of all rows becomes one row.

``top_positions`` serves small k: the k best distinct keys are found with a
bounded top-k (``orderBy().limit(k)``), numbered in a window over at most k
rows and joined back, broadcast because at most k rows remain.

``rank_descending`` serves any number of ranks: the distinct keys are
range-partitioned by the sort order and pinned with a checkpoint, each
partition counts the rows ahead of a key locally, and the rows in earlier
partitions are added from a table of per-partition totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hhreach.sources.sinks import cut_lineage


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _join_back(df: DataFrame, keyed: DataFrame, cols: Sequence[str], extra: Sequence[str],
               how: str = "inner", broadcast: bool = False) -> DataFrame:
    right = keyed.select(*[F.col(c).alias(f"_k_{c}") for c in cols], *extra)
    if broadcast:
        right = F.broadcast(right)
    cond = F.lit(True)
    for c in cols:
        cond = cond & df[c].eqNullSafe(right[f"_k_{c}"])
    joined = df.join(right, cond, how)
    return joined.drop(*[f"_k_{c}" for c in cols])


def top_positions(df: DataFrame, order_cols: Sequence[str], k: int,
                  position_col: str = "position") -> DataFrame:
    """Rows whose position (1 + rows with a strictly larger key, descending) is at most k.

    Rows with a NULL sort key are left out.  Rows tied at the cut all stay.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid = df.where(F.lit(True) if not order_cols else
                     F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in order_cols)))
    keys = valid.groupBy(*order_cols).agg(F.count(F.lit(1)).alias("_n"))
    best = keys.orderBy(*[F.col(c).desc() for c in order_cols]).limit(k)
    w = Window.orderBy(*[F.col(c).desc() for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, -1)
    numbered = best.withColumn(position_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1)
                               .cast("long")).where(F.col(position_col) <= k)
    return _join_back(valid, numbered, order_cols, [position_col], broadcast=True)


def rank_descending(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                    rank_col: str = "rank", ties_col: str | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + rows of the same group with a strictly larger key.

    Keys compare lexicographically, every column descending; rows with a NULL
    sort key are left out.  With ``ties_col`` the number of rows sharing the
    row's group and key is added too.
    """
    valid = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in order_cols)))
    keys = valid.groupBy(*group_cols, *order_cols).agg(F.count(F.lit(1)).alias("_n"))
    ordering = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col(c).desc() for c in order_cols]
    ranged = cut_lineage(keys.repartitionByRange(*ordering)
                         .withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part", *group_cols).orderBy(
        *[F.col(c).desc() for c in order_cols]).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_ahead", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    per_part = ranged.groupBy("_part", *group_cols).agg(F.sum("_n").alias("_pn"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_pn").over(before), F.lit(0)))
    joined = local.join(offsets.drop("_pn"), null_safe_on(local, offsets, ["_part", *group_cols]))
    ranked = joined.select(
        *[local[c] for c in (*group_cols, *order_cols)],
        (F.lit(1) + offsets["_offset"] + local["_ahead"]).cast("long").alias(rank_col),
        local["_n"].cast("long").alias("_n"))
    extra = [rank_col] + ([F.col("_n").alias(ties_col)] if ties_col else [])
    return _join_back(valid, ranked, [*group_cols, *order_cols], extra)
