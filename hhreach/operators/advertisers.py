"""Audiences of whole advertisers: exposure and conversion over all of their campaigns.

Campaigns and advertisers are linked many to many, through campaign names in the hierarchy.
Exposures and credits are mapped to advertisers first and then collapsed to one row per
advertiser and household in a single shuffle, so a household reached by many campaigns of an
advertiser counts once and a hot household id is one row before it meets the profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.operators.reports import GROUP_COLUMNS


def advertiser_campaigns(campaigns: DataFrame, hierarchy: DataFrame, advertisers: Sequence[str] | None = None) -> DataFrame:
    """Distinct (campaign_id, advertiser_name) links; ``advertisers`` narrows them by exact name."""
    deals = hierarchy.where(F.col("advertiser_name").isNotNull())
    if advertisers is not None:
        deals = deals.where(F.col("advertiser_name").isin(list(advertisers)) if advertisers else F.lit(False))
    return (campaigns.join(deals.select("campaign_name", "advertiser_name").distinct(), "campaign_name")
            .select("campaign_id", "advertiser_name").distinct())


def advertiser_segments(exposures: DataFrame, credits: DataFrame, links: DataFrame, profile: DataFrame) -> DataFrame:
    """Exposed and buying households and sales per advertiser and demographic segment.

    ``exposures`` holds (luid, campaign_id) rows with real household ids and ``credits``
    (luid, campaign_id, attributed_amount).  Exposed households count if they have a profile;
    buyers without one stay, in a segment of NULLs.
    """
    seen = exposures.select("luid", "campaign_id", F.lit(True).alias("exposed"), F.lit(None).cast("boolean").alias("bought"),
                            F.lit(None).cast("decimal(28,2)").alias("amount"))
    sales = credits.select("luid", "campaign_id", F.lit(None).cast("boolean"), F.lit(True),
                           F.col("attributed_amount").cast("decimal(28,2)"))
    households = (seen.union(sales).join(links, "campaign_id").groupBy("advertiser_name", "luid")
                  .agg(F.max("exposed").alias("exposed"), F.max("bought").alias("bought"), F.sum("amount").alias("amount")))
    placed = households.join(profile, "luid", "left").where(F.col("bought") | F.col("ranked").isNotNull())
    return placed.groupBy("advertiser_name", *GROUP_COLUMNS).agg(
        F.count_if(F.col("exposed") & F.col("ranked").isNotNull()).alias("exposed_hhs"),
        F.count(F.when(F.col("bought"), F.col("luid"))).alias("buying_hhs"),
        F.sum("amount").cast("decimal(28,2)").alias("attributed_sales"))
