"""Insight and audit jobs over the standard run (or the given parameters)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhreach.operators import audits as A
from hhreach.operators import insights as I
from hhreach.operators.attribution import matched_credits, qualifying_credits
from hhreach.operators.campaigns import select_campaigns
from hhreach.operators.coverage import greedy_reach_order
from hhreach.operators import exposure as E
from hhreach.operators.exposure import qualifying_rows
from hhreach.operators.reports import conversion_segments, profiled_exposed
from hhreach.params import RunParams
from hhreach.plans.context import RunContext
from hhreach.plans.reporting import conversion_report_frame
from hhreach.sources.schema_check import input_schema_check as schema_check_frame
from hhreach.sources.sinks import output_root, replace_table
from hhreach.sources.tables import INPUT_TABLES


def _ctx(spark, data_dir, params=None) -> RunContext:
    return RunContext(spark, data_dir, params)


def _all_campaign_pairs(ctx: RunContext) -> DataFrame:
    """Distinct (luid, campaign_id) over both feeds in the window, any campaign or category."""
    return qualifying_rows(ctx.feeds, ctx.params, categories=False, campaigns=False).where(
        F.col("campaign_id").isNotNull()).distinct()


def _listed_credits(ctx: RunContext, columns=("luid", "attributed_amount", "transaction_date")):
    credits = matched_credits(ctx.table("attributed_transactions"), ctx.cmap, ctx.params, columns)
    return select_campaigns(credits, ids=ctx.params.campaign_ids)


# Audits -------------------------------------------------------------------

def input_schema_check(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Presence, type and NULL profile of every input column the reports read."""
    ctx = _ctx(spark, data_dir, params)
    return schema_check_frame(spark, ctx.inputs.names(INPUT_TABLES))


def persons_quality_report(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Counts of unusable demographic values per check."""
    return A.persons_quality_report(_ctx(spark, data_dir, params).table("persons"))


def transactions_quarantine(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None,
        params: RunParams | None = None) -> DataFrame:
    """Write loadable and quarantined transactions to two tables; return the split summary."""
    ctx = _ctx(spark, data_dir, params)
    root = (output_dir or output_root(spark)).rstrip("/")
    classified = A.classify_transactions(ctx.table("attributed_transactions"))
    clean_path = f"{root}/attributed_transactions_clean"
    quarantine_path = f"{root}/attributed_transactions_quarantine"
    replace_table(classified.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason"),
                  clean_path)
    replace_table(classified.where(F.col("quarantine_reason").isNotNull()), quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn("quarantine_reason", F.lit(None).cast("string"))
    held = spark.read.parquet(quarantine_path)
    return A.quarantine_summary(clean.unionByName(held))


def duplicate_rows_audit(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Exact repeated rows per input table."""
    ctx = _ctx(spark, data_dir, params)
    return A.duplicate_rows_audit(ctx.inputs.names(INPUT_TABLES))


def unprofiled_households(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Household ids in sales or impressions without a demographic profile."""
    ctx = _ctx(spark, data_dir, params)
    return A.unprofiled_households(ctx.table("attributed_transactions"), ctx.feeds, ctx.profile)


def late_arrival_monitor(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """How late rows arrive after their business date, per input and lag bucket."""
    ctx = _ctx(spark, data_dir, params)
    return A.late_arrival_monitor({
        "impressions_display": (ctx.table("impressions_display"), "event_date"),
        "impressions_dsp": (ctx.table("impressions_dsp"), "event_date"),
        "attributed_transactions": (ctx.table("attributed_transactions"), "transaction_date"),
    })


def orphan_transactions(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Trailing-year credits whose sub-campaign reference matches no current sub-campaign."""
    ctx = _ctx(spark, data_dir, params)
    tx = ctx.table("attributed_transactions")
    return A.orphan_transactions(tx, ctx.cmap, qualifying_credits(tx, ctx.params))


def negative_amount_audit(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Returns and reversals among matched credits, per campaign."""
    ctx = _ctx(spark, data_dir, params)
    credits = matched_credits(ctx.table("attributed_transactions"), ctx.cmap, ctx.params,
                              ("attributed_amount",))
    return A.negative_amount_audit(credits)


def sales_outlier_households(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Households above the 99.9th percentile of trailing-year attributed sales."""
    return A.sales_outlier_households(_ctx(spark, data_dir, params).sales)


# Reach and sales insights -------------------------------------------------

def category_reach(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Distinct households, campaigns and impressions per feed category, all campaigns."""
    ctx = _ctx(spark, data_dir, params)
    rows = qualifying_rows(ctx.feeds, ctx.params, columns=(
        "luid", "campaign_id", "category_name", "impression_count"),
        categories=False, campaigns=False)
    return I.category_reach(rows)


def impression_frequency_distribution(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Households per campaign by number of impressions seen."""
    ctx = _ctx(spark, data_dir, params)
    return I.impression_frequency_distribution(E.household_exposure_summary(ctx.feeds, ctx.params))


def frequency_conversion_rate(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Share of exposed households that bought, and their sales, per campaign and frequency."""
    ctx = _ctx(spark, data_dir, params)
    return I.frequency_conversion(E.household_exposure_summary(ctx.feeds, ctx.params), ctx.sales)


def segment_reach_rollup(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Exposed profiled households by each single segment column and overall."""
    ctx = _ctx(spark, data_dir, params)
    return I.segment_reach_rollup(profiled_exposed(ctx.exposed_luids, ctx.profile))


def segment_sales_share(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Each segment's share of sales and buying households (no hierarchy repetition)."""
    ctx = _ctx(spark, data_dir, params)
    return I.segment_sales_share(conversion_report_frame(ctx, fanout=False))


def top_segments_by_sales(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """The ten profiled segments with the most sales for the selected campaigns."""
    ctx = _ctx(spark, data_dir, params)
    return I.top_segments_by_sales(conversion_report_frame(ctx, fanout=False))


def top_campaigns_by_reach(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """The twenty known campaigns reaching the most households over the trailing year."""
    ctx = _ctx(spark, data_dir, params)
    return I.top_campaigns_by_reach(_all_campaign_pairs(ctx), ctx.table("campaigns"))


def monthly_attributed_sales_trend(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Monthly sales, buyers and credits per strategy and listed campaign, all dates."""
    ctx = _ctx(spark, data_dir, params)
    credits = matched_credits(ctx.table("attributed_transactions"), ctx.cmap, None,
                              ("luid", "attributed_amount", "attribution_strategy",
                               "transaction_date"))
    return I.monthly_attributed_sales_trend(select_campaigns(credits, ids=ctx.params.campaign_ids))


def buyer_repeat_rate(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Per listed campaign, buyers who bought in two or more calendar months."""
    return I.buyer_repeat_rate(_listed_credits(_ctx(spark, data_dir, params)))


def profile_match_rate(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Share of each campaign's exposed households that have a profile."""
    ctx = _ctx(spark, data_dir, params)
    return I.profile_match_rate(ctx.exposed, ctx.profile)


def state_reach(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Exposed profiled households, buyers and sales per state."""
    ctx = _ctx(spark, data_dir, params)
    return I.state_reach(ctx.exposed_luids, ctx.listed_sales, ctx.profile)


def conversion_by_campaign_segment(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Sales and buyers per campaign and segment, without pooling campaigns."""
    ctx = _ctx(spark, data_dir, params)
    out = conversion_segments(ctx.listed_sales, ctx.profile, None, fanout=False,
                              extra_keys=("campaign_id", "campaign_name"))
    return out.select("campaign_id", "campaign_name", *I.GROUP_COLUMNS, "attributed_sales",
                      "unique_hhs")


def exposure_by_campaign_segment(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Exposed profiled households per campaign and segment."""
    ctx = _ctx(spark, data_dir, params)
    return I.exposure_by_campaign_segment(ctx.exposed, ctx.profile)


def attributed_sales_by_channel_priority(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Conversion by segment split by sales channel and item-set priority."""
    ctx = _ctx(spark, data_dir, params)
    out = conversion_segments(ctx.listed_sales, ctx.profile, None, fanout=False,
                              extra_keys=("sales_channel", "itemset_priority"))
    return out.select("sales_channel", "itemset_priority", *I.GROUP_COLUMNS,
                      "attributed_sales", "unique_hhs")


def campaign_performance_summary(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Households reached and buying, their overlap and sales, per campaign."""
    ctx = _ctx(spark, data_dir, params)
    return I.campaign_performance_summary(_all_campaign_pairs(ctx), ctx.sales,
                                          ctx.table("campaigns"))


def exposed_buyer_rate(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Share of exposed profiled households that bought, per segment."""
    ctx = _ctx(spark, data_dir, params)
    return I.exposed_buyer_rate(ctx.exposed_luids, ctx.listed_sales, ctx.profile)


def conversion_lift_by_segment(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Exposed against unexposed buyer rates of profiled households, per segment."""
    ctx = _ctx(spark, data_dir, params)
    return I.conversion_lift(ctx.exposed_luids, ctx.listed_sales, ctx.profile)


def feed_overlap_reach(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Per listed campaign, households reached by one feed only or by both."""
    ctx = _ctx(spark, data_dir, params)
    rows = qualifying_rows(ctx.feeds, ctx.params, tag="_feed", categories=False)
    return I.feed_overlap_reach(rows)


def daily_cumulative_reach(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """New and cumulative households reached per campaign and day."""
    ctx = _ctx(spark, data_dir, params)
    rows = qualifying_rows(ctx.feeds, ctx.params, columns=("luid", "campaign_id", "event_date"))
    return I.daily_cumulative_reach(rows)


def post_exposure_conversions(spark: SparkSession, data_dir: str, days: int = 14,
        params: RunParams | None = None) -> DataFrame:
    """Households buying within ``days`` days after their first exposure, and those sales."""
    ctx = _ctx(spark, data_dir, params)
    first = (qualifying_rows(ctx.feeds, ctx.params, columns=("luid", "campaign_id", "event_date"))
             .groupBy("luid", "campaign_id").agg(F.min("event_date").alias("first_date")))
    return I.post_exposure_conversions(first, _listed_credits(ctx), days)


def flight_window_sales(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Each campaign's sales inside and outside its flight dates."""
    ctx = _ctx(spark, data_dir, params)
    credits = matched_credits(ctx.table("attributed_transactions"), ctx.cmap, ctx.params,
                              ("luid", "attributed_amount", "transaction_date"))
    return I.flight_window_sales(credits, ctx.hierarchy_distinct)


def sales_by_advertiser_hierarchy(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Trailing-year sales rolled up the advertiser and category levels."""
    ctx = _ctx(spark, data_dir, params)
    return I.sales_by_advertiser_hierarchy(ctx.sales, ctx.hierarchy_distinct)


def greedy_campaign_reach_order(spark: SparkSession, data_dir: str,
        params: RunParams | None = None) -> DataFrame:
    """Campaigns ordered by the new households each adds to cumulative reach."""
    ctx = _ctx(spark, data_dir, params)
    return greedy_reach_order(_all_campaign_pairs(ctx))


def retargeting_audience_export(spark: SparkSession, data_dir: str, income: str = "High",
                                output_dir: str | None = None,
        params: RunParams | None = None) -> DataFrame:
    """Write exposed, profiled non-buyers of one income band for activation; return them."""
    ctx = _ctx(spark, data_dir, params)
    audience = I.retargeting_audience(ctx.exposed, ctx.listed_sales, ctx.profile, income)
    path = f"{(output_dir or output_root(spark)).rstrip('/')}/retargeting_audience"
    replace_table(audience, path)
    return spark.read.parquet(path).select("luid", "campaigns", "gender", "age")

