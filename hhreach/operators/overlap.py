"""Households that pairs of campaigns share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Campaigns of a household whose pairs one row makes; longer lists are dealt out in parts.
BLOCK_CAMPAIGNS = 64


def _pairs(left: Column, right: Column) -> Column:
    """All (a, b) with a in ``left``, b in ``right`` and a before b."""
    return F.flatten(F.transform(left, lambda a: F.transform(
        F.filter(right, lambda b: a < b), lambda b: F.struct(a.alias("campaign_a"), b.alias("campaign_b")))))


def audience_overlap(exposures: DataFrame, block: int = BLOCK_CAMPAIGNS) -> DataFrame:
    """Reach of both campaigns, shared households and their Jaccard index, per pair that shares any.

    ``exposures`` holds (luid, campaign_id) rows with real household ids.  Each household
    becomes its sorted set of campaigns, and equal sets are counted before pairs are made, so
    pairs are made once for each set that occurs.  The pairs of a household with very many
    campaigns are made in blocks that different tasks work on.
    """
    campaigns = F.array_sort(F.collect_set("campaign_id"))
    sets = (exposures.groupBy("luid").agg(campaigns.alias("campaigns"))
            .groupBy("campaigns").agg(F.count("*").alias("households")))
    reach = sets.select(F.explode("campaigns").alias("campaign"), "households").groupBy("campaign").agg(F.sum("households").alias("hhs"))
    few = sets.where(F.size("campaigns").between(2, block)).select(F.explode(_pairs(F.col("campaigns"), F.col("campaigns"))).alias("pair"), "households")
    parts = F.transform(F.sequence(F.lit(1), F.size("campaigns"), F.lit(block)), lambda at: F.slice("campaigns", at, block))
    many = (sets.where(F.size("campaigns") > block).select(parts.alias("parts"), "households")
            .select(F.posexplode("parts").alias("at", "left"), "parts", "households")
            .select("left", F.explode(F.expr("slice(parts, at + 1, size(parts))")).alias("right"), "households")
            .repartition("left", "right").select(F.explode(_pairs(F.col("left"), F.col("right"))).alias("pair"), "households"))
    shared = few.unionByName(many).groupBy("pair.campaign_a", "pair.campaign_b").agg(F.sum("households").alias("shared_hhs"))
    first, second = (reach.select(F.col("campaign").alias(f"campaign_{x}"), F.col("hhs").alias(f"hhs_{x}")) for x in "ab")
    return shared.join(first, "campaign_a").join(second, "campaign_b").select(
        "campaign_a", "campaign_b", "hhs_a", "hhs_b", "shared_hhs",
        (F.col("shared_hhs") / (F.col("hhs_a") + F.col("hhs_b") - F.col("shared_hhs"))).alias("jaccard"))
