"""Jobs across campaigns on made-up rows and against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hhreach.operators import forecast
from hhreach.operators.overlap import audience_overlap
from hhreach.operators.sharing import shareable_groups
from hhreach.params import RunParams
from hhreach.plans import portfolio
from hhreach.schemas import SEGMENT_COLUMNS
from hhreach.sources.catalog import register_folder, replace_named_table
from hhreach.sources.tables import read_table
from tests.compare import duckdb_rows


@pytest.mark.parametrize("block", [2, 3, 64])
def test_overlap_of_households_with_many_campaigns(spark, block):
    draw = random.Random(1)
    reach = {f"h{k}": draw.sample("ABcdefgh", draw.randint(0, 8)) for k in range(60)}
    rows = [(luid, campaign) for luid, campaigns in reach.items() for campaign in campaigns]
    hhs = Counter(campaign for _, campaign in rows)
    shared = Counter(pair for campaigns in reach.values() for pair in combinations(sorted(campaigns), 2))
    got = audience_overlap(spark.createDataFrame(rows + rows[:20], "luid string, campaign_id string"), block).collect()
    assert {tuple(row) for row in got} == {(a, b, hhs[a], hhs[b], n, n / (hhs[a] + hhs[b] - n)) for (a, b), n in shared.items()}


def _shareable(households, minimum):
    shown, left = Counter(), list(households)
    for kept in range(8, -1, -1):
        groups = Counter(row[:kept] for row in left)
        shown.update({(kept, *key, *[None] * (8 - kept)): n for key, n in groups.items() if n >= minimum})
        left = [row for row in left if groups[row[:kept]] < minimum]
    return shown, left


def test_shareable_groups_equal_repeated_merging(spark):
    draw = random.Random(2)
    values = lambda kinds: draw.choices([None, "a", "b"], kinds)[0]
    households = [(*(values((1, 6, 2)) for _ in range(6)), draw.choice([None, 1, 2]), draw.choice([1, 2])) for _ in range(700)]
    for minimum in (5, 50, 1000):
        shown, left = _shareable(households, minimum)
        table = spark.createDataFrame([(*row, n) for row, n in Counter(households).items()],
                                      ", ".join(f"{c} string" for c in SEGMENT_COLUMNS[:6]) + ", household_size long, number_children long, unique_hhs long")
        got = {tuple(row)[:-1]: row.unique_hhs for row in shareable_groups(table, minimum).collect()}
        assert got == shown and len(left) < minimum


def test_shareable_report_counts_the_exposure_report(spark, sf001, out_dir):
    report = portfolio.shareable_exposure_report(spark, sf001, output_dir=out_dir)
    again = portfolio.shareable_exposure_report(spark, sf001, output_dir=out_dir)
    columns = ", ".join(SEGMENT_COLUMNS)
    _, rows = duckdb_rows(sf001, f"SELECT {columns} FROM household_profile WHERE luid IN (SELECT luid FROM exposed_households)")
    shown, _ = _shareable(rows, 50)
    assert {tuple(row)[:-1]: row.unique_hhs for row in again.collect()} == shown
    assert report.schema == again.schema


def test_named_tables_are_read_and_replaced(spark, sf0001, out_dir):
    database = register_folder(spark, sf0001)
    assert register_folder(spark, sf0001 + "/") == database
    names = [row[0] for row in duckdb_rows(sf0001, "SELECT advertiser_name FROM opportunities WHERE advertiser_name IS NOT NULL")[1]]
    full = portfolio.advertiser_audience_reports(spark, database=database, output_dir=out_dir).collect()
    one = full[0].advertiser_name
    assert one in names
    narrowed = portfolio.advertiser_audience_reports(spark, database=database, advertisers=[one], output_dir=out_dir)
    assert sorted(narrowed.collect(), key=str) == sorted((row for row in full if row.advertiser_name == one), key=str)
    assert spark.table(f"{database}.advertiser_audience_reports").count() == narrowed.count() < len(full)
    replaced = replace_named_table(spark.range(3), database, "advertiser_audience_reports", out_dir)
    assert replaced.columns == ["id"] and replaced.count() == 3


def test_forecast_sees_nothing_after_the_run_date(spark, odd, out_dir):
    """Removing or changing later credits changes no score."""
    credits = read_table(spark, odd, "attributed_transactions").where("attribution_strategy = 'fair_share_14d' and luid <> 'N/A'")
    params = RunParams()
    later = F.col("transaction_date") > F.lit(params.as_of)
    changed = credits.where(~later).unionByName(credits.where(later).limit(5).withColumn("luid", F.lit("new")))
    scores = []
    for table in (credits, changed):
        scored = forecast.forecast(forecast.fit_forecast(table, params), forecast.purchase_features(table, params))
        scores.append({row.luid: round(row.score, 6) for row in scored.select("luid", "score").collect()})
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores[0].values())


def test_forecast_outcomes_and_quality(spark, sf001, out_dir):
    scored = portfolio.household_purchase_forecast(spark, sf001, output_dir=out_dir).toPandas().set_index("luid")
    _, rows = duckdb_rows(sf001, """
        SELECT luid, MAX(CASE WHEN transaction_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-29' THEN 1 ELSE 0 END)
        FROM attributed_transactions WHERE attribution_strategy = 'fair_share_14d' AND luid <> 'N/A' GROUP BY luid
        HAVING COUNT(*) FILTER (WHERE transaction_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30') > 0""")
    assert scored["bought"].to_dict() == dict(rows)
    area = spark.read.json(f"{out_dir}/purchase_forecast/metrics").first()["area_under_curve"]
    assert area >= 0.65
    assert abs(scored["score"].mean() - scored["bought"].mean()) <= 0.1
    assert scored.index.is_unique
