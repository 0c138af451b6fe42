"""Audits of the inputs on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hhreach.operators.audits import classify_transactions, persons_quality_report
from hhreach.plans import reporting
from hhreach.schemas import EXPOSURE_INPUTS
from hhreach.sources.schema_check import InputSchemaError
from hhreach.sources.tables import read_table


def test_missing_column_stops_the_report(spark, sf0001, tmp_path, out_dir):
    for name in EXPOSURE_INPUTS:
        table = read_table(spark, sf0001, name)
        table.drop("gender" if name == "persons" else "").limit(10).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(InputSchemaError, match="gender"):
        reporting.exposure_report(spark, str(tmp_path), output_dir=out_dir)


def test_unusable_person_values_are_counted(spark):
    persons = spark.createDataFrame([
        (1, 10, "FEMALE", "42", "250000+", "2", "0"),
        (1, 10, "FEMALE", "42", "250000+", "2", "0"),
        (2, 10, "male", "4.5", None, "U", None),
        (3, None, None, None, "250000+", "1", "1"),
        (4, 11, "MALE", "30", "250000+", "", "2"),
        (5, 11, "MALE", "31", "UNKOWN", "1", "2"),
    ], "person_id long, household_id long, gender string, age_raw string, income_range string, adults_raw string, children_raw string")
    assert {row["check"]: (row["bad"], row["total"]) for row in persons_quality_report(persons).collect()} == {
        "household_id_null": (1, 6), "gender_other": (2, 6), "age_unparsed": (2, 6), "income_unbanded": (1, 6),
        "adults_unparsed": (2, 6), "children_unparsed": (1, 6), "duplicate_person_rows": (1, 6), "household_income_conflict": (1, 6)}


def test_first_failing_check_is_the_quarantine_reason(spark):
    good = ("700", "12", Decimal("1.00"), "fair_share_14d", dt.date(2024, 1, 1))
    reasons = ("luid_missing", "ref_missing", "amount_missing", "strategy_missing", "date_missing")
    # Row k lacks the values from the k-th on, so its reason is the k-th check's.
    rows = [(*good[:k], *[None] * (5 - k)) for k in range(6)] + [("N/A", *good[1:]), ("700", "1x", None, None, None)]
    table = spark.createDataFrame(rows, "luid string, subcampaign_ref string, attributed_amount decimal(18,2), "
                                        "attribution_strategy string, transaction_date date")
    found = [row["quarantine_reason"] for row in classify_transactions(table).collect()]
    assert found == [*reasons, None, "luid_missing", "ref_not_integer"]
