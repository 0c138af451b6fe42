"""Balanced hold-out groups: households that are not shown a campaign, to measure its effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.operators.ranking import rank_descending
from hhreach.sources.sinks import cut_lineage

#: One household of this many is held out.
GROUP_SIZE = 10


def past_sales(profile: DataFrame, credits: DataFrame) -> DataFrame:
    """luid, income and age of every profile with the sum of its credits, 0 without any."""
    totals = credits.groupBy("luid").agg(F.sum("attributed_amount").alias("amount"))
    return profile.join(totals, "luid", "left").select(
        "luid", "income", "age", F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("past_sales"))


def draw_holdout(households: DataFrame, seed: int, size: int = GROUP_SIZE) -> DataFrame:
    """Add ``held_out``: one household of every ``size``, balanced on income, age and past sales.

    Within each pair of income and age, households are lined up by past sales, equal ones in
    random order, and cut into groups of ``size`` neighbours.  One random place of each group
    is held out.  So above any amount, the held-out households differ from their share by at
    most one, and a last, smaller group holds one out only if its place is taken.  Order and
    places depend on the seed alone, not on how rows are stored.
    """
    # Ranking reads its input twice, and both times must see the same rows.
    lined_up = rank_descending(cut_lineage(households.withColumn("_draw", F.xxhash64(F.lit(seed), F.lit("order"), "luid"))),
                               ["past_sales", "_draw", "luid"], ["income", "age"], "_rank")
    group = F.floor((F.col("_rank") - 1) / size)
    place = F.pmod(F.xxhash64(F.lit(seed), F.lit("place"), "income", "age", group), F.lit(size))
    return lined_up.select(*households.columns, (F.pmod(F.col("_rank") - 1, F.lit(size)) == place).alias("held_out"))
