"""Reports on the hand-worked data set, row by row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hhreach.operators.campaigns import campaign_hierarchy, latest_version
from hhreach.operators.households import household_profile, household_representative
from hhreach.plans.context import RunContext
from hhreach.plans.reporting import conversion_report_frame, exposure_report_frame
from hhreach.schemas import CONVERSION_COLUMNS, EXPOSURE_COLUMNS
from tests.golden import PARAMS, golden_inputs

SEG = ["ranked", "gender", "income", "age", "household_size", "number_children"]


@pytest.fixture()
def ctx(spark):
    return RunContext(spark, params=PARAMS, inputs=golden_inputs(spark))


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_representatives(spark, ctx):
    reps = {r.household_id: r.person_id for r in household_representative(ctx.table("persons")).collect()}
    assert reps == {1: 2, 2: 4, 3: 9, 4: 10, 5: 13, 6: 15}
    numeric = household_representative(ctx.table("persons"), age_order="numeric")
    assert {r.household_id: r.person_id for r in numeric.collect()}[4] == 11


def test_profile_one_row_per_household(ctx):
    prof = household_profile(ctx.table("persons"))
    assert prof.count() == prof.select("luid").distinct().count() == 6
    assert prof.columns == ["luid", "ranked", "gender", "income", "education", "state_code",
                            "age", "marital_status", "household_size", "number_children"]


def test_latest_versions(ctx):
    sub = ctx.table("subcampaigns")
    assert latest_version(sub).count() == 5
    assert latest_version(sub, keep_ties=False).count() == 4


def test_hierarchy_rows(ctx):
    h = campaign_hierarchy(ctx.table("campaign_dim"), ctx.table("opportunities"))
    assert h.where(F.col("campaign_name") == "beta").count() == 2
    hd = campaign_hierarchy(ctx.table("campaign_dim"), ctx.table("opportunities"), distinct=True)
    assert hd.where(F.col("campaign_name") == "beta").count() == 1


def test_exposed_pairs(ctx):
    assert rows(ctx.exposed, ["luid", "campaign_id"]) == sorted(
        [("1", "A"), ("1", "B"), ("3", "B"), ("5", "B"), ("6", "A"), ("99", "A")], key=repr)


def test_conversion_report(ctx):
    report = conversion_report_frame(ctx)
    assert tuple(report.columns) == CONVERSION_COLUMNS
    got = rows(report, SEG + ["attributed_sales", "unique_hhs"])
    assert got == sorted([
        (1, "FEMALE", "Medium", "41- to 60-year-olds", 3, 0, Decimal("21.50"), 2),
        (1, "MALE", "Unknown", "18- to 25-year-olds", None, None, Decimal("14.00"), 1),
        (1, "FEMALE", "High", "Under 18", 2, 1, Decimal("-6.00"), 1),
        (None, None, None, None, None, None, Decimal("9.00"), 2),
    ], key=repr)
    first = report.where(F.col("ranked").isNull()).first()
    assert first.education is None and first.insert_date == dt.date(2024, 6, 30)
    assert report.where(F.col("ranked") == 1).first().education == "x"


def test_conversion_without_fanout(ctx):
    report = conversion_report_frame(ctx, fanout=False)
    got = {(r.gender, r.income): r.attributed_sales for r in report.collect()}
    assert got[("FEMALE", "Medium")] == Decimal("16.50")


def test_conversion_without_ties(spark, ctx):
    from hhreach.operators.attribution import attributed_sales
    from hhreach.operators.campaigns import campaign_map
    from hhreach.operators.reports import conversion_report
    cmap = campaign_map(ctx.table("subcampaigns"), ctx.table("campaigns"), keep_ties=False)
    sales = attributed_sales(ctx.table("attributed_transactions"), cmap, PARAMS)
    report = conversion_report(sales, ctx.profile, ctx.hierarchy, PARAMS)
    got = {(r.gender, r.income): r.attributed_sales for r in report.collect()}
    assert got[("MALE", "Unknown")] == Decimal("7.00")


def test_exposure_report(ctx):
    report = exposure_report_frame(ctx)
    assert tuple(report.columns) == EXPOSURE_COLUMNS
    assert rows(report, SEG + ["unique_hhs"]) == sorted([
        (1, "FEMALE", "Medium", "41- to 60-year-olds", 3, 0, 2),
        (1, None, "Null", "61-year-olds and Up", 4, 1, 1),
        (1, "FEMALE", "Low", "NULL", 3, 0, 1),
    ], key=repr)


def test_unknown_campaign_gives_empty_reports(spark):
    params = PARAMS.with_(campaign_ids=("NOPE",))
    ctx = RunContext(spark, params=params, inputs=golden_inputs(spark))
    assert conversion_report_frame(ctx).count() == 0
    assert exposure_report_frame(ctx).count() == 0
    assert tuple(conversion_report_frame(ctx).columns) == CONVERSION_COLUMNS


def test_bad_reference_on_qualifying_credit_fails(spark):
    from tests.golden import TRANSACTIONS
    bad = TRANSACTIONS + [("1", "x", "1.00", dt.date(2024, 1, 15), "primary")]
    ctx = RunContext(spark, params=PARAMS, inputs=golden_inputs(spark, transactions=bad))
    with pytest.raises(PySparkException):
        conversion_report_frame(ctx).collect()


def test_bad_reference_outside_window_is_ignored(spark):
    from tests.golden import TRANSACTIONS
    bad = TRANSACTIONS + [("1", "x", "1.00", dt.date(2020, 1, 15), "primary"),
                          ("1", "x", "1.00", dt.date(2024, 1, 15), "other")]
    ctx = RunContext(spark, params=PARAMS, inputs=golden_inputs(spark, transactions=bad))
    assert conversion_report_frame(ctx).count() == 4


def test_leading_zero_reference_matches_but_luid_does_not(spark):
    from tests.golden import TRANSACTIONS
    extra = TRANSACTIONS + [("001", "010", "1.00", dt.date(2024, 1, 15), "primary")]
    ctx = RunContext(spark, params=PARAMS, inputs=golden_inputs(spark, transactions=extra))
    nulls = conversion_report_frame(ctx).where(F.col("ranked").isNull()).first()
    assert nulls.attributed_sales == Decimal("10.00") and nulls.unique_hhs == 3
