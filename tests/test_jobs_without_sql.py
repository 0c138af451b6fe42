"""Jobs whose result SQL cannot state, checked by round trip, brute force or bound.

* incremental and streaming jobs must end equal to the batch result;
* greedy ordering, heavy households and lookalike scores are recomputed by
  brute force in Python over the same small tables;
* sketches and samples must meet their stated error bounds;
* the propensity model is judged on its held-out households.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from hhreach.operators.approximate import heavy_households
from hhreach.operators.incremental import changed_households
from hhreach.params import RunParams
from hhreach.plans import BLOCKS, blocks, incremental, insights, reference_sql, reporting
from hhreach.plans.context import RunContext
from hhreach.plans.incremental import incremental_profile_upsert, store_profile
from hhreach.schemas import SEGMENT_COLUMNS
from hhreach.sources.tables import read_table
from hhreach.streaming.feeds import FEED_SCHEMA, daily_reach_result, daily_reach_stream, exposed_households_stream, feed_stream
from hhreach.streaming.sales import TRANSACTION_SCHEMA, attributed_sales_stream, attributed_sales_totals
from tests.compare import assert_same_rows, duckdb_rows

KEYS = ("ranked", *SEGMENT_COLUMNS)


def _frame(data_dir: str, name: str) -> pd.DataFrame:
    cols, rows = duckdb_rows(data_dir, f"SELECT * FROM {name}" if name in BLOCKS else reference_sql(name))
    return pd.DataFrame(rows, columns=cols)


def _land(df, folder: str, pieces: int) -> list[str]:
    """Write ``df`` as ``pieces`` files in arrival order; return the piece folders."""
    ordered = df.withColumn("_piece", F.ntile(pieces).over(
        Window.orderBy(F.col("loaded_at").asc_nulls_first())))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"piece={i:03d}")
        ordered.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


# Incremental ----------------------------------------------------------------

def test_incremental_merge_takes_later_arrivals(spark, sf0001, tmp_path):
    """Credits that arrive after a merge, in the same month or without an arrival time, are merged next."""
    data, names = tmp_path / "data", ("subcampaigns", "campaigns")
    for name in names:
        read_table(spark, sf0001, name).write.parquet(f"{data}/{name}.parquet")
    credits = read_table(spark, sf0001, "attributed_transactions")
    cut = dt.datetime(2024, 5, 11, tzinfo=dt.timezone.utc)
    early = F.coalesce(F.col("loaded_at") <= F.lit(cut), F.col("transaction_date") < F.lit("2024-03-01"))
    target = f"{data}/attributed_transactions.parquet"

    def merged(params: RunParams) -> list:
        return sorted(incremental.incremental_attributed_sales_merge(
            spark, str(data), params=params, output_dir=str(tmp_path / "out")).collect(), key=repr)

    def recomputed(params: RunParams) -> list:
        return sorted(blocks.attributed_sales(spark, str(data), params).collect(), key=repr)

    credits.where(early).write.parquet(target)
    assert merged(RunParams()) == recomputed(RunParams())
    credits.where(~F.coalesce(early, F.lit(False))).write.mode("append").parquet(target)
    assert merged(RunParams()) == recomputed(RunParams())
    other = RunParams(strategy="last_touch_14d")
    assert merged(other) == recomputed(other) != recomputed(RunParams())


def test_moved_value_changes_household(spark):
    """A value that moves to the neighbouring column, leaving NULL behind, is a change."""
    schema = "household_id long, adults_raw string, children_raw string"
    before = spark.createDataFrame([(1, "2", None), (2, "1", "1")], schema)
    after = spark.createDataFrame([(1, None, "2"), (2, "1", "1")], schema)
    assert [r.household_id for r in changed_households(before, after).collect()] == [1]


def test_history_replaces_only_its_own_date(spark, sf0001, out_dir):
    dates = (dt.date(2024, 6, 30), dt.date(2024, 9, 30))
    none = RunParams(campaign_ids=("absent",))
    assert reporting.exposure_report_history(spark, sf0001, dates[:1], none, out_dir).count() == 0
    full = reporting.exposure_report_history(spark, sf0001, dates, output_dir=out_dir).groupBy("report_date").count().collect()
    assert len(full) == 2
    left = reporting.exposure_report_history(spark, sf0001, dates[:1], none, out_dir).groupBy("report_date").count().collect()
    assert left == [row for row in full if row.report_date == dates[1]]


def test_insight_for_other_campaigns(spark, sf0001):
    other = spark.read.parquet(f"{sf0001}/impressions_display.parquet").where("campaign_id <> '0TWUigO'").first().campaign_id
    found = insights.feed_overlap_reach(spark, sf0001, RunParams(campaign_ids=(other,), categories=None)).collect()
    assert {row.campaign_id for row in found} == {other}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incremental_merge_equals_full_recompute(spark, request, folder, out_dir):
    data_dir = request.getfixturevalue(folder)
    first = incremental.incremental_attributed_sales_merge(spark, data_dir, output_dir=out_dir)
    assert_same_rows(first, data_dir, "SELECT * FROM attributed_sales")
    again = incremental.incremental_attributed_sales_merge(spark, data_dir, output_dir=out_dir)
    assert_same_rows(again, data_dir, "SELECT * FROM attributed_sales")


def test_next_run_goes_on_from_the_last(spark, sf0001, out_dir, monkeypatch):
    """A later run date reads the same store and merges nothing again; many batches are merged into one layer."""
    monkeypatch.setattr("hhreach.operators.incremental.MAX_LAYERS", 3)
    for days in range(3):
        params = RunParams().with_(as_of=RunParams().as_of + dt.timedelta(days=days))
        merged = incremental.incremental_attributed_sales_merge(spark, sf0001, params=params, output_dir=out_dir)
        assert sorted(merged.collect(), key=str) == sorted(blocks.attributed_sales(spark, sf0001, params).collect(), key=str)
        folders = {path for path, _, files in os.walk(out_dir) if "v=" in path}
        assert days == 0 or folders == before
        before = folders
    log = spark.read.parquet(f"{out_dir}/attributed_sales_store/*/_layers")
    assert log.agg(F.max(F.size("layers"))).first()[0] == 3


def test_incremental_merge_any_batch_split(spark, sf0001, out_dir):
    utc = dt.timezone.utc
    marks = [dt.datetime(2023, 1, 1, tzinfo=utc), dt.datetime(2024, 6, 15, tzinfo=utc),
             dt.datetime(2030, 1, 1, tzinfo=utc)]
    merged = incremental.incremental_attributed_sales_merge(spark, sf0001, marks=marks,
                                                            output_dir=out_dir)
    assert_same_rows(merged, sf0001, "SELECT * FROM attributed_sales")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_upsert_equals_recompute(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    current = read_table(spark, data_dir, "persons")
    bucket = F.pmod(F.xxhash64("household_id"), F.lit(10))
    # An invented earlier snapshot: some households absent, some rows altered,
    # some households with one made-up extra person.
    previous = (current.where(F.col("household_id").isNull() | (bucket != 0))
                .withColumn("age_raw", F.when(bucket == 1, F.lit("41")).otherwise(F.col("age_raw")))
                .unionByName(current.where(bucket == 2).dropDuplicates(["household_id"])
                             .withColumn("person_id", F.col("person_id") + F.lit(9_000_000_000))
                             .withColumn("gender", F.lit("MALE"))))
    store = str(tmp_path / "profile_store")
    store_profile(spark, previous, store)
    updated = incremental_profile_upsert(spark, previous, current, store)
    assert_same_rows(updated, data_dir, "SELECT * FROM household_profile")
    again = incremental_profile_upsert(spark, current, current, store)
    assert_same_rows(again, data_dir, "SELECT * FROM household_profile")


# Streaming ------------------------------------------------------------------

def test_exposed_pairs_stream_resumes_to_batch_result(spark, odd, tmp_path):
    feeds = []
    for name in ("impressions_display", "impressions_dsp"):
        feeds.append(_land(read_table(spark, odd, name), str(tmp_path / "parts" / name), 4))
    landing = [str(tmp_path / "landing" / name) for name in ("impressions_display", "impressions_dsp")]
    sink, checkpoint = str(tmp_path / "pairs"), str(tmp_path / "checkpoint")

    def deliver(pieces):
        for paths, target in zip(feeds, landing):
            for i in pieces:
                spark.read.parquet(paths[i]).write.mode("append").parquet(target)

    deliver([0, 1])
    exposed_households_stream(spark, landing, sink, checkpoint, files_per_trigger=1).awaitTermination()
    deliver([2, 3])
    exposed_households_stream(spark, landing, sink, checkpoint, files_per_trigger=1).awaitTermination()
    out = spark.read.parquet(sink).select("luid", "campaign_id")
    assert_same_rows(out, odd, "SELECT * FROM exposed_households")


def test_sales_stream_resumes_to_batch_totals(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    pieces = _land(read_table(spark, odd, "attributed_transactions"), str(tmp_path / "parts"), 3)
    sink, checkpoint = str(tmp_path / "totals"), str(tmp_path / "ck")
    cmap = RunContext(spark, odd).cmap
    for batch in (pieces[:2], pieces[2:]):
        for path in batch:
            spark.read.parquet(path).write.mode("append").parquet(landing)
        attributed_sales_stream(spark, landing, cmap, sink, checkpoint,
                                files_per_trigger=1).awaitTermination()
    assert_same_rows(attributed_sales_totals(spark, sink), odd, "SELECT * FROM attributed_sales")


def test_sales_stream_keeps_totals_in_its_table(spark, tmp_path, monkeypatch):
    """None stay in memory, batches are merged, and a batch repeated after a stop counts once."""
    monkeypatch.setattr("hhreach.streaming.sales.MERGED_BATCHES", 2, raising=False)
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "totals"), tmp_path / "ck"
    cmap = spark.createDataFrame([(7, "c1", "Oats")], "subcampaign_number bigint, campaign_id string, campaign_name string")
    params = RunParams()

    def totals():
        attributed_sales_stream(spark, landing, cmap, sink, str(checkpoint)).awaitTermination()
        return {(row.luid, row.sales_channel): row.attributed_amount for row in attributed_sales_totals(spark, sink).collect()}

    for last in range(1, 6):
        # Credits made up for this test.
        credits = [(luid, "7", channel, "brand", amount, params.strategy, params.as_of, None) for luid, channel, amount in (
            ("1", "store", Decimal(last)), ("1", None, Decimal(-1)), (None, "store", None))]
        spark.createDataFrame(credits, TRANSACTION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        expected = {("1", "store"): Decimal(last * (last + 1) // 2), ("1", None): Decimal(-last), (None, "store"): None}
        assert totals() == expected
        for name in (str(last - 1), f".{last - 1}.crc"):
            (checkpoint / "commits" / name).unlink()
        assert totals() == expected
    assert not (checkpoint / "state").exists()


def test_daily_reach_reads_a_batch_again_only_to_close_days(spark, tmp_path, monkeypatch):
    """With missing values, repeated rows, a household in both feeds and a batch that adds no household."""
    read, folders, sink = spark.sparkContext.accumulator(0), [str(tmp_path / name) for name in "ab"], str(tmp_path / "reach")
    count = F.udf(lambda luid: read.add(1) or luid, "string")
    monkeypatch.setattr("hhreach.streaming.feeds.feed_stream", lambda *args, **options: feed_stream(*args, **options).withColumn("luid", count("luid")))
    campaign, day = RunParams().campaign_ids[0], dt.date(2024, 3, 1)

    def reach(*rows, passes=2):
        # Impressions made up for this test.
        for folder in folders:
            spark.createDataFrame([(luid, key, None, date, 1, loaded) for luid, key, date, loaded in rows], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        before = read.value
        daily_reach_stream(spark, folders, sink, str(tmp_path / "ck")).awaitTermination()
        assert read.value - before == passes * len(folders) * len(rows)
        return [[tuple(row) for row in daily_reach_result(spark, sink, closed_only).collect()] for closed_only in (False, True)]

    soon, later = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 20)
    assert reach(("1", campaign, day, soon), ("1", campaign, day, soon), ("2", campaign, day, soon), ("3", campaign, day, None), ("N/A", campaign, day, soon),
                 (None, campaign, day, soon), ("4", None, day, soon), ("5", campaign, None, soon), ("6", "elsewhere", day, None), passes=3) == [[(campaign, day, 2, 2)], []]
    assert reach((None, None, None, None)) == [[(campaign, day, 2, 2)], []]
    assert reach(("7", "elsewhere", None, later), passes=3) == [[(campaign, day, 2, 2)]] * 2
    assert reach(("8", campaign, day, soon)) == [[(campaign, day, 2, 4)]] * 2


def test_daily_on_time_reach_stream(spark, odd, tmp_path):
    """The second feed runs two files behind, and a row dated far ahead arrives first."""
    sink, folders, pieces = str(tmp_path / "reach"), [], []
    ahead = spark.createDataFrame([("1", "elsewhere", None, dt.date(2090, 1, 1), 1, None)], FEED_SCHEMA)
    for name in ("impressions_display", "impressions_dsp"):
        folders.append(str(tmp_path / "landing" / name))
        ahead.write.parquet(folders[-1])
        pieces.append(_land(read_table(spark, odd, name), str(tmp_path / "parts" / name), 4))
    for step in range(6):
        for folder, own, lag in zip(folders, pieces, (0, 2)):
            if 0 <= step - lag < len(own):
                spark.read.parquet(own[step - lag]).write.mode("append").parquet(folder)
        daily_reach_stream(spark, folders, sink, str(tmp_path / "ck")).awaitTermination()
        closed = daily_reach_result(spark, sink, closed_only=True)
        # A feed that has delivered nothing yet keeps all days open.
        assert (closed.count() == 0) == (step < 2)
    got = {(r.campaign_id, r.event_date): (r.unique_hhs, r.late_rows)
           for r in daily_reach_result(spark, sink).collect()}
    final = {(r.campaign_id, r.event_date): r.unique_hhs for r in closed.collect()}
    assert len(final) == closed.count() and all(got[day][0] == n for day, n in final.items())
    last = spark.read.parquet(f"{sink}/state").agg(F.max("last")).first()[0]
    still_open = spark.read.parquet(f"{sink}/open/{last % 2}/households").select("campaign_id", "event_date").distinct().collect()
    assert {tuple(day) for day in still_open} == got.keys() - final.keys()

    listed = set(RunParams().campaign_ids)
    luids, late_rows = defaultdict(set), Counter()
    for name in ("impressions_display", "impressions_dsp"):
        df = pd.read_parquet(os.path.join(odd, f"{name}.parquet"),
                             columns=["luid", "campaign_id", "event_date", "loaded_at"])
        for luid, cid, day, loaded in df.itertuples(index=False):
            if day is None or pd.isna(day) or luid is None or luid == "N/A" or cid not in listed:
                continue
            day = pd.Timestamp(day).date()
            cutoff = pd.Timestamp(day, tz="UTC") + pd.Timedelta(days=8)
            loaded_ts = None if loaded is None or pd.isna(loaded) else pd.Timestamp(loaded)
            if loaded_ts is not None and loaded_ts.tzinfo is None:
                loaded_ts = loaded_ts.tz_localize("UTC")
            if loaded_ts is not None and loaded_ts < cutoff:
                luids[(cid, day)].add(luid)
            else:
                late_rows[(cid, day)] += 1
    want = {k: (len(v), late_rows.get(k, 0)) for k, v in luids.items()}
    assert got == want


# Brute force ----------------------------------------------------------------

def _reach_sets(data_dir: str) -> dict[str, set]:
    sets = defaultdict(set)
    lo, hi = pd.Timestamp("2023-09-30").date(), pd.Timestamp("2024-09-30").date()
    for name in ("impressions_display", "impressions_dsp"):
        df = pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"),
                             columns=["luid", "campaign_id", "event_date"])
        for luid, cid, day in df.itertuples(index=False):
            if luid is None or luid == "N/A" or cid is None or day is None or pd.isna(day):
                continue
            if lo <= pd.Timestamp(day).date() <= hi:
                sets[cid].add(luid)
    return sets


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_greedy_order_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sets = _reach_sets(data_dir)
    covered, want = set(), []
    left = dict(sets)
    while left:
        neg_gain, cid = min((-len(s - covered), c) for c, s in left.items())
        gain = -neg_gain
        if gain == 0:
            break
        covered |= left.pop(cid)
        want.append((len(want) + 1, cid, gain, len(covered)))
    got = [tuple(r) for r in insights.greedy_campaign_reach_order(spark, data_dir)
           .orderBy("step").collect()]
    assert got == want
    assert got[-1][3] == len(set().union(*sets.values()))


def test_short_summaries_of_heavy_households_keep_their_bounds(spark):
    """Far more households than counters, in tasks that each see a different part."""
    draw = random.Random(3)
    rows = [(f"h{min(int(draw.paretovariate(0.6)), 5000)}", draw.choice([None, 1, 2, 9])) for _ in range(40_000)]
    rows += [("N/A", 1000), (None, 1000)]
    weight = Counter()
    for luid, n in rows:
        weight[luid] += (n or 0) if luid not in (None, "N/A") else 0
    total, share = sum(weight.values()), 0.01
    table = spark.createDataFrame(rows, "luid string, impression_count long").repartition(9)
    got = {row.luid: row.est_impressions for row in heavy_households(table, share).collect()}
    assert {luid for luid, n in weight.items() if n >= share * total} <= got.keys()
    assert all(weight[luid] <= n <= weight[luid] + 0.4 * share * total for luid, n in got.items())


# Bounds ---------------------------------------------------------------------

def _exact_segments(data_dir: str) -> dict[tuple, int]:
    columns = ", ".join(KEYS)
    _, rows = duckdb_rows(data_dir, f"SELECT {columns}, COUNT(*) FROM household_profile "
                                    f"WHERE luid IN (SELECT luid FROM exposed_households) GROUP BY {columns}")
    return {row[:-1]: row[-1] for row in rows}


def _assert_sketched(rows, exact):
    got = {tuple(r[c] for c in KEYS): r.unique_hhs_approx for r in rows}
    assert got.keys() == exact.keys()
    close = 0
    for key, n in exact.items():
        if n <= 100:
            assert abs(got[key] - n) <= 5
        close += abs(got[key] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sketch_reach_within_bounds(spark, request, folder, out_dir):
    data_dir = request.getfixturevalue(folder)
    exact = _exact_segments(data_dir)
    for _ in range(2):
        _assert_sketched(incremental.approx_exposure_reach_by_segment(spark, data_dir, output_dir=out_dir).collect(), exact)


def test_later_runs_sketch_new_arrivals_only(spark, odd, tmp_path):
    """Impressions arrive in two parts; the second run must not need the first part again."""
    data_dir, out_dir = str(tmp_path / "tables"), str(tmp_path / "out")
    early = F.col("loaded_at") < F.lit("2024-03-01").cast("timestamp")
    feeds = {name: read_table(spark, odd, name) for name in ("impressions_display", "impressions_dsp")}
    read_table(spark, odd, "persons").write.parquet(f"{data_dir}/persons.parquet")
    for name, feed in feeds.items():
        feed.where(early).write.parquet(f"{data_dir}/{name}.parquet")
    first = incremental.approx_exposure_reach_by_segment(spark, data_dir, output_dir=out_dir).collect()
    for name, feed in feeds.items():
        feed.where(~early | F.col("loaded_at").isNull()).write.mode("overwrite").parquet(f"{data_dir}/{name}.parquet")
    second = incremental.approx_exposure_reach_by_segment(spark, data_dir, output_dir=out_dir).collect()
    assert len(first) < len(second)
    _assert_sketched(second, _exact_segments(odd))


# Audits ---------------------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_keeps_every_row(spark, request, folder, out_dir):
    data_dir = request.getfixturevalue(folder)
    summary = insights.transactions_quarantine(spark, data_dir, output_dir=out_dir).collect()
    total = read_table(spark, data_dir, "attributed_transactions").count()
    assert sum(r["rows"] for r in summary) == total
    clean = spark.read.parquet(os.path.join(out_dir, "attributed_transactions_clean")).count()
    held = spark.read.parquet(os.path.join(out_dir, "attributed_transactions_quarantine")).count()
    assert clean + held == total
    assert all((r.status == "accepted") == (r.reason is None) for r in summary)

