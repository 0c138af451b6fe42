"""What changed between two runs of the same report: days, late rows and households."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hhreach.functions.expressions import in_window, real_luid, utc_date
from hhreach.operators.attribution import strict_reference
from hhreach.params import RunParams


def visible(day: str, run: RunParams) -> Column:
    """Rows that a run sees: dated in its window and loaded by its run date (or at an unknown time)."""
    loaded = F.col("loaded_at").isNull() | (utc_date("loaded_at") <= F.lit(run.as_of))
    return F.coalesce(in_window(day, run) & loaded, F.lit(False))


def sales_change(transactions: DataFrame, cmap: DataFrame, before: RunParams, after: RunParams) -> DataFrame:
    """Sales of both runs per campaign, and the three parts of their difference.

    One scan serves both runs: each credit is marked with the runs that see it.
    """
    first, second = visible("transaction_date", before), visible("transaction_date", after)
    either = (F.col("attribution_strategy") == F.lit(after.strategy)) & (first | second)
    credits = transactions.where(either).select(strict_reference(either).alias("subcampaign_number"), "transaction_date", "attributed_amount",
                                                first.alias("first"), second.alias("second"))
    day = F.col("transaction_date")

    def total(rows: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("attributed_amount"))), F.lit(0)).cast("decimal(28,2)").alias(name)

    return credits.join(cmap.select("subcampaign_number", "campaign_id"), "subcampaign_number").groupBy("campaign_id").agg(
        total(F.col("first"), "sales_before"),
        total(F.col("first") & ~F.col("second"), "sales_left"),
        total(F.col("second") & (day > F.lit(before.as_of)), "sales_entered"),
        total(F.col("second") & ~F.col("first") & (day <= F.lit(before.as_of)), "sales_late"),
        total(F.col("second"), "sales_after"))


def reach_change(feeds: Sequence[DataFrame], before: RunParams, after: RunParams) -> DataFrame:
    """Households reached in both runs per campaign, and those lost and gained."""
    first, second = visible("event_date", before), visible("event_date", after)
    rows = reduce(DataFrame.unionByName, (
        feed.where(real_luid("luid") & F.col("campaign_id").isNotNull() & (first | second))
            .select("campaign_id", "luid", first.alias("first"), second.alias("second")) for feed in feeds))
    households = rows.groupBy("campaign_id", "luid").agg(F.max("first").alias("first"), F.max("second").alias("second"))
    return households.groupBy("campaign_id").agg(
        F.count_if("first").alias("hhs_before"), F.count_if(F.col("first") & ~F.col("second")).alias("hhs_lost"),
        F.count_if(F.col("second") & ~F.col("first")).alias("hhs_gained"), F.count_if("second").alias("hhs_after"))


def explain_change(sales: DataFrame, reach: DataFrame) -> DataFrame:
    """Both changes side by side; a campaign without sales or reach has zeros there."""
    amounts, counts = sales.columns[1:], reach.columns[1:]
    return sales.join(reach, "campaign_id", "full").select(
        "campaign_id", *(F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(c) for c in amounts),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
