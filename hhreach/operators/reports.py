"""The conversion and exposure reports, one row per demographic segment.

Conversion: attributed sales and distinct buying households per segment,
pooled over the selected campaigns.  Buyers without a profile form one row
whose profile columns are NULL.  With ``fanout`` (the default) each credit
is counted once per hierarchy row that carries its campaign name, at least
once; that factor is applied as a multiplier instead of a row-multiplying
join.

Exposure: distinct exposed households that have a profile, per segment.

Both reports stamp constant label columns and the run date after
aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.operators.campaigns import hierarchy_multiplicity, select_campaigns
from hhreach.params import RunParams
from hhreach.schemas import CONVERSION_COLUMNS, EXPOSURE_COLUMNS, SEGMENT_COLUMNS

GROUP_COLUMNS = ("ranked", *SEGMENT_COLUMNS)


def report_labels(df: DataFrame, params: RunParams, columns: tuple[str, ...]) -> DataFrame:
    """Add the constant label and run-date columns and put ``columns`` in order."""
    run_date = F.lit(params.as_of)
    constants = {
        "start_date": run_date,
        "end_date": run_date,
        "insert_date": run_date,
    }
    for name in params.labels:
        constants[name] = F.lit(params.label(name))
    for name in ("advertiser_name", "campaign_name", "division_L0", "department_L1",
                 "category_L2", "subcategory_L3", "sales_channel", "itemset_priority"):
        constants.setdefault(name, F.lit(params.label(name)))
    wanted = {k: v for k, v in constants.items() if k in columns}
    return df.withColumns(wanted).select(*columns)


def selected_sales(sales: DataFrame, params: RunParams, hierarchy: DataFrame | None) -> DataFrame:
    """Attributed sales rows of the campaigns the parameters select."""
    return select_campaigns(sales, params.campaign_ids, params.campaign_names,
                            params.subcategories, hierarchy)


def sales_by_household(sales: DataFrame, hierarchy: DataFrame | None, fanout: bool) -> DataFrame:
    """Per luid (NULL is one group): summed sales, with the hierarchy multiplier if asked.

    Collapsing to one row per household before the profile join keeps hot
    ids such as 'N/A' to a single row and turns the distinct count into a
    plain count.
    """
    amount = F.col("attributed_amount")
    if fanout:
        if hierarchy is None:
            raise ValueError("fan-out needs the campaign hierarchy")
        mult = hierarchy_multiplicity(hierarchy)
        sales = sales.join(mult, "campaign_name", "left")
        amount = amount * F.coalesce(F.col("hierarchy_rows"), F.lit(1)).cast("int")
    return sales.groupBy("luid").agg(F.sum(amount).alias("attributed_amount"))


def conversion_segments(sales: DataFrame, profile: DataFrame, hierarchy: DataFrame | None,
                        fanout: bool = True, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sales and buying households per (extra keys, ranked, segment)."""
    if extra_keys:
        amount = F.col("attributed_amount")
        if fanout:
            mult = hierarchy_multiplicity(hierarchy)
            sales = sales.join(mult, "campaign_name", "left")
            amount = amount * F.coalesce(F.col("hierarchy_rows"), F.lit(1)).cast("int")
        per_hh = sales.groupBy(*extra_keys, "luid").agg(F.sum(amount).alias("attributed_amount"))
    else:
        per_hh = sales_by_household(sales, hierarchy, fanout)
    joined = per_hh.join(profile, "luid", "left")
    return joined.groupBy(*extra_keys, *GROUP_COLUMNS).agg(
        F.sum("attributed_amount").cast("decimal(28,2)").alias("attributed_sales"),
        F.count("luid").cast("long").alias("unique_hhs"),
    )


def conversion_report(sales: DataFrame, profile: DataFrame, hierarchy: DataFrame | None,
                      params: RunParams, fanout: bool = True) -> DataFrame:
    """Conversion report over attributed sales of the selected campaigns."""
    chosen = selected_sales(sales, params, hierarchy)
    segments = conversion_segments(chosen, profile, hierarchy, fanout)
    return report_labels(segments, params, CONVERSION_COLUMNS)


def profiled_exposed(exposed_luids: DataFrame, profile: DataFrame) -> DataFrame:
    """Profiles of exposed households (a semi join: each household once)."""
    return profile.join(exposed_luids.select("luid"), "luid", "left_semi")


def exposure_segments(exposed_luids: DataFrame, profile: DataFrame) -> DataFrame:
    """Distinct profiled exposed households per (ranked, segment)."""
    audience = profiled_exposed(exposed_luids, profile)
    return audience.groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("unique_hhs"))


def exposure_report(exposed_luids: DataFrame, profile: DataFrame, params: RunParams) -> DataFrame:
    """Exposure report from distinct exposed luids and household profiles."""
    return report_labels(exposure_segments(exposed_luids, profile), params, EXPOSURE_COLUMNS)
