"""The report jobs: household profile, conversion, exposure and their refresh.

Each job validates its inputs, builds its report lazily, replaces the
report's table under ``output_dir`` (default: the warehouse folder) and
returns the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhreach.operators.reports import conversion_report as build_conversion
from hhreach.operators.reports import exposure_report as build_exposure
from hhreach.operators.reports import exposure_segments, GROUP_COLUMNS
from hhreach.params import RunParams
from hhreach.plans.context import RunContext
from hhreach.schemas import CONVERSION_INPUTS, EXPOSURE_INPUTS
from hhreach.sources.sinks import output_root, replace_table


def _root(spark: SparkSession, output_dir: str | None) -> str:
    return (output_dir or output_root(spark)).rstrip("/")


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    replace_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


def household_profile(spark: SparkSession, data_dir: str, params: RunParams | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Write the household profile table and return it.

    Both reports can then read the stored profile instead of recomputing it.
    """
    ctx = RunContext(spark, data_dir, params)
    ctx.require("persons")
    path = f"{_root(spark, output_dir)}/household_profile"
    return _write_and_read(spark, ctx.profile, path)


def conversion_report_frame(ctx: RunContext, fanout: bool = True,
                            profile: DataFrame | None = None) -> DataFrame:
    hierarchy = ctx.hierarchy if (fanout or ctx.params.subcategories is not None) else None
    return build_conversion(ctx.credits, profile if profile is not None else ctx.profile,
                            hierarchy, ctx.params, fanout=fanout)


def exposure_report_frame(ctx: RunContext, profile: DataFrame | None = None) -> DataFrame:
    return build_exposure(ctx.exposed_luids,
                          profile if profile is not None else ctx.profile, ctx.params)


def conversion_report(spark: SparkSession, data_dir: str, params: RunParams | None = None,
                      output_dir: str | None = None, fanout: bool = True,
                      table: str = "conversion_report") -> DataFrame:
    """Replace the conversion report table for the selected campaigns and return it."""
    ctx = RunContext(spark, data_dir, params)
    ctx.require(*CONVERSION_INPUTS)
    report = conversion_report_frame(ctx, fanout=fanout)
    return _write_and_read(spark, report, f"{_root(spark, output_dir)}/{table}")


def conversion_report_result(spark: SparkSession, data_dir: str,
                             params: RunParams | None = None) -> DataFrame:
    """The conversion report computed from the input tables, without writing a table.

    Unlike ``conversion_report`` the result never reads a stored table, so it
    stays valid when a later run replaces that table.
    """
    ctx = RunContext(spark, data_dir, params)
    ctx.require(*CONVERSION_INPUTS)
    return conversion_report_frame(ctx)


def conversion_report_no_fanout(spark: SparkSession, data_dir: str,
                                params: RunParams | None = None,
                                output_dir: str | None = None) -> DataFrame:
    """Conversion report in which every credit counts once (no hierarchy repetition)."""
    ctx = RunContext(spark, data_dir, params)
    ctx.require("subcampaigns", "campaigns", "attributed_transactions", "persons")
    return conversion_report_frame(ctx, fanout=False)


def conversion_report_by_subcategory(spark: SparkSession, data_dir: str,
                                     subcategories: tuple[str, ...] = ("HOT CEREAL L3",),
                                     params: RunParams | None = None) -> DataFrame:
    """Conversion report selecting campaigns by advertiser subcategory instead of id."""
    params = (params or RunParams()).with_(campaign_ids=None, subcategories=subcategories)
    ctx = RunContext(spark, data_dir, params)
    ctx.require(*CONVERSION_INPUTS)
    return conversion_report_frame(ctx)


def conversion_report_by_campaign_name(spark: SparkSession, data_dir: str,
                                       names: tuple[str, ...] | None = None,
                                       name_ids: tuple[str, ...] = ("0TWUigO", "1YfPxYW"),
                                       params: RunParams | None = None) -> DataFrame:
    """Conversion report selecting campaigns by exact name instead of id.

    Without ``names`` the names are looked up from ``campaigns`` for the ids in
    ``name_ids``; the lookup stays a semi join inside the plan.
    """
    params = (params or RunParams()).with_(campaign_ids=None)
    ctx = RunContext(spark, data_dir, params)
    ctx.require(*CONVERSION_INPUTS)
    if names is not None:
        ctx.params = params.with_(campaign_names=tuple(names))
        return conversion_report_frame(ctx)
    wanted = (ctx.table("campaigns").where(F.col("campaign_id").isin(list(name_ids)))
              .where(F.col("campaign_name").isNotNull()).select("campaign_name"))
    sales = ctx.sales.join(wanted, "campaign_name", "left_semi")
    return build_conversion(sales, ctx.profile, ctx.hierarchy, ctx.params, fanout=True)


def exposure_report(spark: SparkSession, data_dir: str, params: RunParams | None = None,
                    output_dir: str | None = None, table: str = "exposure_report") -> DataFrame:
    """Replace the exposure report table for the selected campaigns and categories."""
    ctx = RunContext(spark, data_dir, params)
    ctx.require(*EXPOSURE_INPUTS)
    return _write_and_read(spark, exposure_report_frame(ctx), f"{_root(spark, output_dir)}/{table}")


def audience_reports_refresh(spark: SparkSession, data_dir: str, params: RunParams | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """Build the profile once, then replace both report tables for one parameter set.

    The profile is written first and both reports read the stored copy, so
    it is computed once and a lost executor never recomputes it.  Each table
    is replaced whole; after a stop, running again with the same parameters
    rewrites all three tables completely.  Returns (report, rows written).
    """
    ctx = RunContext(spark, data_dir, params)
    ctx.require(*sorted(set(CONVERSION_INPUTS) | set(EXPOSURE_INPUTS)))
    root = _root(spark, output_dir)
    profile = _write_and_read(spark, ctx.profile, f"{root}/household_profile")
    conversion_path = f"{root}/conversion_report"
    exposure_path = f"{root}/exposure_report"
    replace_table(conversion_report_frame(ctx, profile=profile), conversion_path)
    replace_table(exposure_report_frame(ctx, profile=profile), exposure_path)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(name).alias("report"), "rows")
        for name, path in (("conversion", conversion_path), ("exposure", exposure_path))
    ]
    return counts[0].unionByName(counts[1])


def exposure_report_history(spark: SparkSession, data_dir: str,
                            run_dates: tuple[dt.date, ...] | None = None,
                            params: RunParams | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Keep one exposure report per run date in a table partitioned by report_date.

    Each run replaces only its own date's folder, also when it has no rows, so other
    dates stay.  The profile is stored once and read for every date.  Without
    ``run_dates`` the report is made for the run date and for three months before it.
    """
    base = params or RunParams()
    run_dates = run_dates or (base.with_(months=3).window_start, base.as_of)
    path = f"{_root(spark, output_dir)}/exposure_report_history"
    ctx = RunContext(spark, data_dir, base)
    ctx.require(*EXPOSURE_INPUTS)
    profile = _write_and_read(spark, ctx.profile, f"{_root(spark, output_dir)}/household_profile")
    for run_date in run_dates:
        run = RunContext(spark, params=base.with_(as_of=run_date), inputs=ctx.inputs)
        segments = exposure_segments(run.exposed_luids, profile)
        columns = segments.select(*GROUP_COLUMNS, "unique_hhs")
        replace_table(columns, f"{path}/report_date={run_date.isoformat()}")
    schema = columns.schema.add("report_date", "date")
    return spark.read.schema(schema).parquet(path).select("report_date", *GROUP_COLUMNS, "unique_hhs")
