"""Band boundaries, integer parsing and the trailing window."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hhreach.functions.expressions import age_band, household_composition, income_band, parse_int
from hhreach.params import RunParams


def evaluate(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_age_bands(spark):
    values = ["-1", "17", "18", "25", "26", "40", "41", "60", "61", "120", " 42", "+7"]
    assert evaluate(spark, age_band, values) == [
        "Under 18", "Under 18", "18- to 25-year-olds", "18- to 25-year-olds",
        "26- to 40-year-olds", "26- to 40-year-olds", "41- to 60-year-olds",
        "41- to 60-year-olds", "61-year-olds and Up", "61-year-olds and Up",
        "41- to 60-year-olds", "Under 18"]


def test_bad_ages_are_the_null_string(spark):
    assert evaluate(spark, age_band, [None, "", "U", "4.5", "1e2", "0x1F"]) == ["NULL"] * 6


def test_integral_ages(spark):
    assert evaluate(spark, age_band, [9, 45], "bigint") == ["Under 18", "41- to 60-year-olds"]


def test_income_bands(spark):
    labels = ["UNKOWN", "1000-14999", "15000-24999", "25000-34999", "35000-49999",
              "50000-74999", "75000-99999", "100000-124999", "125000-149999", "150000-174999",
              "175000-199999", "200000-249999", "250000+", None, "UNKNOWN", "250000"]
    assert evaluate(spark, income_band, labels) == (
        ["Unknown"] + ["Low"] * 4 + ["Medium"] * 2 + ["High"] * 6 + ["Null"] * 3)


def test_parse_int(spark):
    assert evaluate(spark, parse_int, ["010", " 3 ", "-2", "U", "", None, "4.5",
                                       "99999999999999999999"]) == [10, 3, -2, None, None,
                                                                    None, None, None]


def test_composition(spark):
    df = spark.createDataFrame([("U", "2"), ("1", "1"), ("2", "")], "a string, c string")
    size, kids = household_composition("a", "c")
    assert [tuple(r) for r in df.select(size, kids).collect()] == [(None, 2), (2, 1), (None, None)]


@pytest.mark.parametrize("as_of, start", [
    (dt.date(2024, 9, 30), dt.date(2023, 9, 30)),
    (dt.date(2024, 2, 29), dt.date(2023, 2, 28)),
    (dt.date(2024, 3, 31), dt.date(2023, 3, 31)),
])
def test_window_start(spark, as_of, start):
    assert RunParams(as_of=as_of).window_start == start
    spark_start = spark.range(1).select(F.add_months(F.lit(as_of), -12)).first()[0]
    assert spark_start == start


def test_params_validation():
    with pytest.raises(ValueError):
        RunParams(campaign_ids="0TWUigO")
    with pytest.raises(ValueError):
        RunParams(months=-1)
    with pytest.raises(ValueError):
        RunParams(labels={"nope": "x"})
    assert RunParams(as_of="2024-01-31").as_of == dt.date(2024, 1, 31)


def test_scale_settings_follow_input_volume():
    from hhreach.sources.session import PARTITION_BYTES, scale_settings
    small = scale_settings(10 * PARTITION_BYTES)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // PARTITION_BYTES
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    with pytest.raises(ValueError):
        scale_settings(-1)


def test_apply_scale_settings(spark):
    from hhreach.sources.session import apply_scale_settings, scale_settings
    before = {key: spark.conf.get(key) for key in scale_settings(0)}
    try:
        applied = apply_scale_settings(spark, 0)
        assert all(spark.conf.get(key) == value for key, value in applied.items())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
