"""Report jobs whose result follows from another one or from plain counts."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from hhreach.params import RunParams
from hhreach.plans import blocks, insights, reporting
from hhreach.schemas import REQUIRED_COLUMNS
from hhreach.sources.tables import read_table
from tests.compare import duckdb_rows


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_replaces_both_reports(spark, request, folder, out_dir):
    """Tables left by a run with other parameters, or by one that stopped, don't show."""
    data_dir = request.getfixturevalue(folder)
    spark.range(5).write.parquet(f"{out_dir}/exposure_report")
    reporting.audience_reports_refresh(spark, data_dir, RunParams(campaign_ids=None, categories=None), out_dir)
    counts = reporting.audience_reports_refresh(spark, data_dir, output_dir=out_dir).collect()
    written = {name: spark.read.parquet(f"{out_dir}/{name}_report") for name in ("conversion", "exposure")}
    assert {row.report: row["rows"] for row in counts} == {name: table.count() for name, table in written.items()}
    for name, job in (("conversion", reporting.conversion_report), ("exposure", reporting.exposure_report)):
        alone = job(spark, data_dir, output_dir=f"{out_dir}/alone")
        assert _rows(written[name].select(*alone.columns)) == _rows(alone)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_other_selections_equal_the_ids_they_stand_for(spark, request, folder, out_dir):
    data_dir = request.getfixturevalue(folder)

    def by_ids(condition):
        _, found = duckdb_rows(data_dir, f"SELECT DISTINCT campaign_id FROM campaigns WHERE campaign_name IN ({condition})")
        return _rows(reporting.conversion_report(spark, data_dir, RunParams(campaign_ids=tuple(row[0] for row in found)), out_dir))

    assert _rows(reporting.conversion_report_by_subcategory(spark, data_dir)) == by_ids(
        "SELECT campaign_name FROM campaign_hierarchy WHERE subcategory_L3 = 'HOT CEREAL L3'")
    assert _rows(reporting.conversion_report_by_campaign_name(spark, data_dir)) == by_ids(
        "SELECT campaign_name FROM campaigns WHERE campaign_id IN ('0TWUigO', '1YfPxYW')")


def test_schema_check_of_complete_and_damaged_tables(spark, odd, tmp_path):
    """Made-up damage: persons without a gender and with a numeric state."""
    for name in REQUIRED_COLUMNS:
        table = read_table(spark, odd, name)
        if name == "persons":
            table = table.drop("gender").withColumn("state_code", table["person_id"])
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    want = {}
    for name, columns in REQUIRED_COLUMNS.items():
        table = pd.read_parquet(f"{odd}/{name}.parquet")
        types = dict(read_table(spark, odd, name).dtypes)
        want.update({(name, column): (True, types[column], True, int(table[column].isna().sum()), len(table)) for column, _ in columns})
    found = lambda data_dir: {tuple(row)[:2]: tuple(row)[2:] for row in insights.input_schema_check(spark, data_dir).collect()}
    assert found(odd) == want
    rows = want["persons", "gender"][-1]
    want["persons", "gender"] = (False, None, False, None, rows)
    want["persons", "state_code"] = (True, "bigint", False, 0, rows)
    assert found(str(tmp_path)) == want
