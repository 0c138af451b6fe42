"""Jobs across all campaigns: advertiser reports, caused sales, shared audiences and forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhreach.functions.expressions import real_luid
from hhreach.operators import forecast as P
from hhreach.operators.advertisers import advertiser_campaigns, advertiser_segments
from hhreach.operators.attribution import matched_credits
from hhreach.operators.changes import explain_change, reach_change, sales_change
from hhreach.operators.effects import TOUCH_DAYS, feed_sales_credit as split_by_feed, incremental_sales
from hhreach.operators.exposure import qualifying_rows
from hhreach.operators.holdout import draw_holdout, past_sales
from hhreach.operators.overlap import audience_overlap
from hhreach.operators.removal import removal_credit
from hhreach.operators.reports import exposure_segments
from hhreach.operators.sharing import shareable_groups
from hhreach.params import RunParams
from hhreach.plans.context import RunContext
from hhreach.schemas import CONVERSION_INPUTS, EXPOSURE_INPUTS
from hhreach.sources.catalog import named_inputs, register_folder, replace_named_table
from hhreach.sources.sinks import cut_lineage, output_root, replace_table


def advertiser_audience_reports(spark: SparkSession, data_dir: str | None = None, params: RunParams | None = None,
                                advertisers: Sequence[str] | None = None, categories: Sequence[str] | None = None,
                                database: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Exposure and conversion by demographic segment for every advertiser, as a replaced named table.

    Inputs are the named tables of ``database``; without one, the tables of ``data_dir`` are
    given names first.  ``advertisers`` and ``categories`` narrow the run, ``params`` gives
    strategy, window and run date.
    """
    database = database or register_folder(spark, data_dir)
    params = (params or RunParams()).with_(campaign_ids=None, categories=categories)
    ctx = RunContext(spark, params=params, inputs=named_inputs(spark, database))
    ctx.require(*sorted({*CONVERSION_INPUTS, *EXPOSURE_INPUTS}))
    links = advertiser_campaigns(ctx.table("campaigns"), ctx.hierarchy, advertisers)
    credits = matched_credits(ctx.table("attributed_transactions"), ctx.cmap, params, columns=("luid", "attributed_amount"))
    report = advertiser_segments(qualifying_rows(ctx.feeds, params), credits, links, ctx.profile)
    return replace_named_table(report, database, "advertiser_audience_reports", output_dir)


def feed_sales_credit(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sales of every campaign by the ad feed that buyers saw in the two weeks before."""
    ctx = RunContext(spark, data_dir, params)
    days = F.col("event_date").between(F.date_sub(F.lit(ctx.params.window_start), TOUCH_DAYS), F.lit(ctx.params.as_of))
    touches = qualifying_rows(ctx.feeds, ctx.params, columns=("luid", "campaign_id", "event_date"), tag="_feed",
                              window=False, categories=False, campaigns=False).where(days)
    credits = matched_credits(ctx.table("attributed_transactions"), ctx.cmap, ctx.params,
                              columns=("luid", "transaction_date", "attributed_amount"))
    return split_by_feed(touches, credits)


def campaign_incremental_sales(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sales that each campaign caused, against unexposed households of the same income and age."""
    ctx = RunContext(spark, data_dir, params)
    exposures = qualifying_rows(ctx.feeds, ctx.params, categories=False, campaigns=False)
    return incremental_sales(exposures, ctx.credits, ctx.table("campaigns"), cut_lineage(ctx.profile.select("luid", "income", "age")))


def campaign_audience_overlap(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Households reached by both campaigns of every pair."""
    ctx = RunContext(spark, data_dir, params)
    rows = qualifying_rows(ctx.feeds, ctx.params, categories=False, campaigns=False)
    return audience_overlap(rows.where(F.col("campaign_id").isNotNull()))


def shareable_exposure_report(spark: SparkSession, data_dir: str, params: RunParams | None = None,
                              output_dir: str | None = None) -> DataFrame:
    """Exposure report without small groups, as a replaced table."""
    ctx = RunContext(spark, data_dir, params)
    ctx.require(*EXPOSURE_INPUTS)
    report = shareable_groups(exposure_segments(ctx.exposed_luids, ctx.profile))
    path = f"{(output_dir or output_root(spark)).rstrip('/')}/shareable_exposure_report"
    replace_table(report, path)
    return spark.read.parquet(path).select(*report.columns)


def household_purchase_forecast(spark: SparkSession, data_dir: str, params: RunParams | None = None,
                                output_dir: str | None = None) -> DataFrame:
    """Probability that each household that bought in the window buys in the next 90 days.

    ``bought`` says whether it did, as far as the data go.  The model is saved under
    ``output_dir``, with the area under the ROC curve beside it.
    """
    ctx = RunContext(spark, data_dir, params)
    credits = ctx.table("attributed_transactions").where(
        (F.col("attribution_strategy") == ctx.params.strategy) & real_luid("luid")).select("luid", "transaction_date", "attributed_amount")
    root = f"{(output_dir or output_root(spark)).rstrip('/')}/purchase_forecast"
    features = P.purchase_features(credits, ctx.params)
    model = P.fit_forecast(credits, ctx.params)
    model.write().overwrite().save(f"{root}/model")
    scored = cut_lineage(P.with_outcome(P.forecast(model, features), credits, ctx.params.as_of).select("luid", "bought", "score"))
    area = P.area_under_curve(scored) if scored.select("bought").distinct().count() > 1 else None
    spark.createDataFrame([(area,)], "area_under_curve double").write.mode("overwrite").json(f"{root}/metrics")
    return scored


def campaign_holdout_groups(spark: SparkSession, data_dir: str, params: RunParams | None = None, seed: int = 1) -> DataFrame:
    """One household in ten to hold out of the next campaign, balanced on income, age and past sales."""
    ctx = RunContext(spark, data_dir, params)
    return draw_holdout(past_sales(ctx.profile, ctx.credits), seed)


def campaign_removal_credit(spark: SparkSession, data_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sales of the window shared out by how many purchases would be lost without each campaign."""
    ctx = RunContext(spark, data_dir, params)
    touches = qualifying_rows(ctx.feeds, ctx.params, columns=("luid", "campaign_id", "event_date"), categories=False, campaigns=False)
    credits = matched_credits(ctx.table("attributed_transactions"), ctx.cmap, ctx.params,
                              columns=("luid", "transaction_date", "attributed_amount"))
    return removal_credit(touches.where("campaign_id is not null"), credits.where(real_luid("luid")))


def report_change_explained(spark: SparkSession, data_dir: str, params: RunParams | None = None,
                            previous: dt.date | None = None) -> DataFrame:
    """Why sales and reach of each campaign differ from an earlier run, by default that of last month's end."""
    ctx = RunContext(spark, data_dir, params)
    before = ctx.params.with_(as_of=previous or ctx.params.as_of.replace(day=1) - dt.timedelta(days=1))
    return explain_change(sales_change(ctx.table("attributed_transactions"), ctx.cmap, before, ctx.params),
                          reach_change(ctx.feeds, before, ctx.params))
