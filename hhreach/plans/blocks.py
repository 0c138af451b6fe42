"""Jobs that expose the building blocks of the reports on their own.

They are useful to inspect one step of a report, and each returns a lazy
DataFrame over the input tables of ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hhreach.operators import campaigns as C
from hhreach.operators import exposure as E
from hhreach.operators import households as H
from hhreach.operators.campaigns import select_campaigns
from hhreach.params import RunParams
from hhreach.plans.context import RunContext
from hhreach.sources.tables import read_table


def household_gender_counts(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Female, male and all members per household id."""
    return H.household_gender_counts(read_table(spark, data_dir, "persons"))


def household_representative(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """The person row that stands for each household (ages compared as text)."""
    return H.household_representative(read_table(spark, data_dir, "persons"))


def household_representative_numeric_age(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """The household representative with ages compared as numbers."""
    return H.household_representative(read_table(spark, data_dir, "persons"), age_order="numeric")


def person_demographic_bands(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Income band, age band and household composition of each person row."""
    return H.person_demographic_bands(read_table(spark, data_dir, "persons"))


def household_composition_distribution(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Profiled households by household size and number of children."""
    return H.household_composition_distribution(RunContext(spark, data_dir, params).profile)


def latest_subcampaign_versions(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Every sub-campaign row at its highest version, ties kept."""
    return C.latest_version(read_table(spark, data_dir, "subcampaigns"))


def latest_subcampaign_versions_no_ties(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """One row per sub-campaign at its highest version, ties broken deterministically."""
    return C.latest_version(read_table(spark, data_dir, "subcampaigns"), keep_ties=False)


def campaign_map(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Current sub-campaign number -> campaign id and name."""
    return RunContext(spark, data_dir, params).cmap


def campaign_hierarchy(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Campaign records with dates, advertiser and category levels (repeats kept)."""
    return RunContext(spark, data_dir, params).hierarchy


def campaign_hierarchy_distinct(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """The campaign hierarchy without repeated rows."""
    return RunContext(spark, data_dir, params).hierarchy_distinct


def attributed_sales(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """One strategy's trailing-year sales by campaign, luid, channel and priority."""
    ctx = RunContext(spark, data_dir, params)
    ctx.require("attributed_transactions", "subcampaigns", "campaigns")
    return ctx.sales


def selected_attributed_sales(spark: SparkSession, data_dir: str,
                              ids: tuple[str, ...] | None = ("0TWUigO", "1YfPxYW", "yjN8w85"),
                              names: tuple[str, ...] | None = None,
                              subcategories: tuple[str, ...] | None = ("HOT CEREAL L3", "DOG TREATS"),
                              params: RunParams | None = None) -> DataFrame:
    """Attributed sales narrowed by campaign ids, names and hierarchy subcategories."""
    ctx = RunContext(spark, data_dir, params)
    return select_campaigns(ctx.sales, ids, names, subcategories, ctx.hierarchy)


def qualified_impressions(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Distinct exposed (luid, campaign_id) pairs of the display feed."""
    ctx = RunContext(spark, data_dir, params)
    return E.qualified_impressions(ctx.table("impressions_display"), ctx.params)


def exposed_households(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Distinct exposed (luid, campaign_id) pairs of both feeds."""
    return RunContext(spark, data_dir, params).exposed


def exposure_hierarchy(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Exposed pairs with campaign name and advertiser hierarchy attached."""
    ctx = RunContext(spark, data_dir, params)
    return E.exposure_hierarchy(ctx.exposed, ctx.table("campaigns"), ctx.hierarchy)


def household_exposure_summary(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """First/last exposure, exposure days and impressions per household and campaign."""
    ctx = RunContext(spark, data_dir, params)
    return E.household_exposure_summary(ctx.feeds, ctx.params)


def version_tie_audit(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Sub-campaigns whose highest version appears on several rows."""
    return C.version_tie_audit(read_table(spark, data_dir, "subcampaigns"))


def hierarchy_fanout_audit(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Campaigns whose sales the conversion report multiplies through the hierarchy."""
    ctx = RunContext(spark, data_dir, params)
    return C.hierarchy_fanout_audit(ctx.table("campaigns"), ctx.hierarchy)
