"""Campaign metadata: current sub-campaign versions, names and hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.schemas import HIERARCHY_COLUMNS

PRESENT = "yes"


def latest_version(df: DataFrame, key: str = "subcampaign_id", version: str = "version",
                   keep_ties: bool = True, tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows at their key's highest version; NULL keys and versions never qualify.

    With ``keep_ties`` every row at the highest version stays, exact repeats
    included.  The maximum is found by a partially aggregated ``groupBy`` and
    joined back on (key, version), so a key with very many rows spreads over
    the join instead of landing in one window partition.

    Without ``keep_ties`` one row per key remains: the smallest by
    ``tie_break`` (default: the remaining columns in order, NULLs last), found
    by one aggregation over a sort struct.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    if keep_ties:
        top = valid.groupBy(key).agg(F.max(version).alias(version))
        return valid.join(top, [key, version], "inner").select(*df.columns)
    rest = list(tie_break) or [c for c in df.columns if c not in (key, version)]
    order = [(F.lit(0) - F.col(version)).alias("_neg_version")]
    for c in rest:
        order += [F.col(c).isNull().alias(f"_{c}_missing"), F.col(c).alias(f"_{c}")]
    order.append(F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    best = valid.groupBy(key).agg(F.min(F.struct(*order)).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in df.columns])


def campaign_map(subcampaigns: DataFrame, campaigns: DataFrame, keep_ties: bool = True) -> DataFrame:
    """Current sub-campaign number -> campaign id and name.

    Tied current rows stay as often as they occur; rows whose campaign is
    unknown are dropped.
    """
    current = latest_version(subcampaigns, keep_ties=keep_ties)
    return (current.join(campaigns, "campaign_id", "inner")
            .select("subcampaign_number", "campaign_id", "campaign_name"))


def campaign_hierarchy(campaign_dim: DataFrame, opportunities: DataFrame,
                       distinct: bool = False) -> DataFrame:
    """Campaign records with flight dates, advertiser and four category levels.

    A record needs an opportunity id above 1 and present_flag exactly 'yes';
    it pairs with every current deal ('yes') of that id.  Repeats are kept
    unless ``distinct``.
    """
    records = campaign_dim.where(
        F.col("opportunity_id").isNotNull()
        & (F.col("opportunity_id") > 1)
        & (F.col("present_flag") == PRESENT)
    )
    deals = opportunities.where(F.col("present_flag") == PRESENT)
    joined = records.alias("c").join(
        deals.alias("o"), F.col("c.opportunity_id") == F.col("o.opportunity_id"), "inner")
    out = joined.select(
        F.col("c.campaign_name").alias("campaign_name"),
        F.col("o.advertiser_name").alias("advertiser_name"),
        F.col("c.start_date").alias("start_date"),
        F.col("c.end_date").alias("end_date"),
        F.col("o.division_L0").alias("division_L0"),
        F.col("o.department_L1").alias("department_L1"),
        F.col("o.category_L2").alias("category_L2"),
        F.col("o.subcategory_L3").alias("subcategory_L3"),
    )
    return out.distinct() if distinct else out.select(*HIERARCHY_COLUMNS)


def hierarchy_multiplicity(hierarchy: DataFrame) -> DataFrame:
    """campaign_name -> number of hierarchy rows carrying that name."""
    return (hierarchy.where(F.col("campaign_name").isNotNull())
            .groupBy("campaign_name").agg(F.count(F.lit(1)).alias("hierarchy_rows")))


def select_campaigns(df: DataFrame, ids: Sequence[str] | None = None,
                     names: Sequence[str] | None = None,
                     subcategories: Sequence[str] | None = None,
                     hierarchy: DataFrame | None = None) -> DataFrame:
    """Rows meeting every supplied condition on campaign id, name or subcategory.

    ``None`` means no condition and an empty list selects nothing.  The
    subcategory condition keeps campaign names that have a hierarchy row with
    a listed ``subcategory_L3``; it is a semi join, so rows are never repeated.
    """
    cond = F.lit(True)
    if ids is not None:
        cond = cond & (F.col("campaign_id").isin(list(ids)) if ids else F.lit(False))
    if names is not None:
        cond = cond & (F.col("campaign_name").isin(list(names)) if names else F.lit(False))
    out = df.where(cond)
    if subcategories is not None:
        if hierarchy is None:
            raise ValueError("a subcategory selection needs the campaign hierarchy")
        wanted = (hierarchy.where(F.col("subcategory_L3").isin(list(subcategories)))
                  .select("campaign_name") if subcategories
                  else hierarchy.select("campaign_name").where(F.lit(False)))
        out = out.join(wanted, "campaign_name", "left_semi")
    return out


def version_tie_audit(subcampaigns: DataFrame) -> DataFrame:
    """Sub-campaigns whose highest version is held by two or more rows."""
    current = latest_version(subcampaigns)
    return (current.groupBy("subcampaign_id").agg(
                F.max("version").alias("max_version"),
                F.count(F.lit(1)).alias("tied_rows"),
                F.count_distinct("campaign_id").alias("campaigns"))
            .where(F.col("tied_rows") > 1)
            .select("subcampaign_id", "max_version",
                    F.col("tied_rows").cast("long").alias("tied_rows"),
                    F.col("campaigns").cast("long").alias("campaigns")))


def hierarchy_fanout_audit(campaigns: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Campaigns whose name has more than one hierarchy row (their sales get multiplied)."""
    per_name = (hierarchy.where(F.col("campaign_name").isNotNull())
                .groupBy("campaign_name").agg(
                    F.count(F.lit(1)).alias("hierarchy_rows"),
                    F.count_distinct(F.struct(*[F.col(c) for c in HIERARCHY_COLUMNS]))
                    .alias("distinct_rows")))
    return (campaigns.join(per_name.where(F.col("hierarchy_rows") > 1), "campaign_name", "inner")
            .select("campaign_id", "campaign_name",
                    F.col("hierarchy_rows").cast("long").alias("hierarchy_rows"),
                    F.col("distinct_rows").cast("long").alias("distinct_rows")))
