"""Hold-out draws, removal credit and erasure on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hhreach.operators.erasure import erase_households
from hhreach.operators.holdout import draw_holdout
from hhreach.operators.removal import removal_credit
from hhreach.plans import portfolio
from hhreach.sources.catalog import finish_swap, swap_named_table


def _assert_balanced(rows):
    strata = defaultdict(list)
    for row in rows:
        strata[row.income, row.age].append(row)
    for members in strata.values():
        for amount in {row.past_sales for row in members}:
            above = [row.held_out for row in members if row.past_sales >= amount]
            assert abs(sum(above) - len(above) / 10) <= 1


def test_holdout_is_balanced_and_repeatable(spark):
    draw = random.Random(3)
    rows = [(str(k), draw.choice(["low", "high", None]), draw.choice(["young", "old"]), draw.choice([-5, 0, 0, 0, 10, k])) for k in range(3000)]
    schema = "luid string, income string, age string, past_sales long"
    first = draw_holdout(spark.createDataFrame(rows, schema), 7).collect()
    draw.shuffle(rows)
    again = draw_holdout(spark.createDataFrame(rows, schema).repartition(5), 7).collect()
    other = draw_holdout(spark.createDataFrame(rows, schema), 8).collect()
    assert len(first) == 3000 and set(first) == set(again)
    _assert_balanced(first)
    _assert_balanced(other)
    held, held_by_other = ({row.luid for row in drawn if row.held_out} for drawn in (first, other))
    assert len(held & held_by_other) < 80  # 30 are expected by chance


def test_every_household_has_the_same_chance(spark):
    """Also in strata of fewer than ten households."""
    rows = [(f"{kind}{k}", str(k), "young", sales) for k in range(2000) for kind, sales in (("a", 5), ("b", 1), ("c", 1))]
    drawn = draw_holdout(spark.createDataFrame(rows, "luid string, income string, age string, past_sales long"), 5).where("held_out").collect()
    assert all(150 < n < 250 for n in Counter(row.luid[0] for row in drawn).values())


def test_holdout_covers_every_profile(spark, odd):
    rows = portfolio.campaign_holdout_groups(spark, odd).collect()
    assert len({row.luid for row in rows}) == len(rows) > 1000
    _assert_balanced(rows)


def _reaches(paths, without=None):
    """Probability of a purchase by following the chain step by step, with one campaign taken out."""
    steps = defaultdict(Counter)
    for path, bought in paths:
        for here, there in zip(["start", *path], [*path, "bought" if bought else "lost"]):
            steps[here][there] += 1
    at, bought = {"start": 1.0}, 0.0
    for _ in range(3000):
        following = defaultdict(float)
        for here, weight in at.items():
            for there, count in steps[here].items():
                if there != without:
                    following[there] += weight * count / steps[here].total()
        bought += following.pop("bought", 0)
        following.pop("lost", None)
        at = following
    return bought


def test_removal_credit_equals_following_the_chain(spark):
    draw = random.Random(4)
    start, touches, credits, paths = dt.date(2024, 1, 1), [], [], []
    campaigns_of, sales = Counter(), 0
    for k in range(80):
        seen = {(start + dt.timedelta(draw.randint(0, 6)), draw.choice("ABcde")) for _ in range(draw.randint(0, 6))}
        touches += [(str(k), campaign, day) for day, campaign in seen] * draw.randint(1, 2)
        bought = [(str(k), start + dt.timedelta(draw.randint(0, 9)), draw.choice([None, 10, 25])) for _ in range(draw.choice([0, 0, 1, 2]))]
        credits += bought
        path = [campaign for day, campaign in sorted(seen) if not bought or day <= min(row[1] for row in bought)]
        if path:
            paths.append((path, bool(bought)))
            campaigns_of.update(set(path))
            sales += sum(row[2] or 0 for row in bought)
    whole = _reaches(paths)
    effects = {campaign: 1 - _reaches(paths, campaign) / whole for campaign in campaigns_of}
    touches = spark.createDataFrame(touches, "luid string, campaign_id string, event_date date")
    credits = spark.createDataFrame(credits, "luid string, transaction_date date, attributed_amount int")
    got = {row.campaign_id: row for row in removal_credit(touches, credits).collect()}
    assert {campaign: row.path_hhs for campaign, row in got.items()} == campaigns_of
    for campaign, effect in effects.items():
        assert got[campaign].removal_effect == pytest.approx(effect)
        assert got[campaign].credited_sales == pytest.approx(sales * effect / sum(effects.values()))
    assert removal_credit(touches, credits.limit(0)).count() == removal_credit(touches.limit(0), credits).count() == 0


def test_removal_credit_is_the_same_in_narrow_strips(spark):
    """Seven campaigns in strips of at most 14 numbers, two columns each."""
    draw, start = random.Random(6), dt.date(2024, 1, 1)
    touches = spark.createDataFrame([(str(draw.randrange(60)), draw.choice("ABCDEFG"), start + dt.timedelta(draw.randrange(9))) for _ in range(300)],
                                    "luid string, campaign_id string, event_date date")
    credits = spark.createDataFrame([(str(k), start + dt.timedelta(8), k) for k in range(0, 60, 3)], "luid string, transaction_date date, attributed_amount int")
    whole, strips = (sorted(removal_credit(touches, credits, *cells).collect()) for cells in ((), (14,)))
    assert len(whole) == 7
    for one, other in zip(whole, strips, strict=True):
        assert tuple(one) == pytest.approx(tuple(other))


@pytest.fixture()
def database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS made_up_households")
    yield "made_up_households"
    spark.sql("DROP DATABASE made_up_households CASCADE")


def test_erasure_matches_exact_ids_and_runs_again(spark, database):
    people = [(50, "a"), (50, "a"), (7, "b"), (None, "c")]
    events = [("50", 1), ("050", 2), ("50 ", 3), (None, 4), ("N/A", 5), ("50", 1), ("7", 6), ("7", 6)]
    spark.createDataFrame(people, "household_id long, name string").write.saveAsTable(f"{database}.persons")
    spark.createDataFrame(events, "luid string, n int").write.saveAsTable(f"{database}.events")
    columns = {"persons": "household_id", "events": "luid"}
    requests = spark.createDataFrame([("50",), ("50",), (None,), ("99",)], "luid string")
    report = erase_households(spark, database, requests, columns)
    assert [tuple(row) for row in report.collect()] == [("persons", 1, 2, 2), ("events", 1, 2, 6)]
    left = Counter(tuple(row) for row in spark.table(f"{database}.events").collect())
    assert left == Counter(event for event in events if event[0] != "50")
    again = erase_households(spark, database, requests, columns)
    assert [tuple(row) for row in again.collect()] == [("persons", 0, 0, 2), ("events", 0, 0, 6)]
    more = erase_households(spark, database, spark.createDataFrame([("7",)], "luid string"), columns)
    assert [tuple(row) for row in more.collect()] == [("persons", 1, 1, 1), ("events", 1, 2, 4)]
    assert {row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()} == {"persons", "events"}


def test_erasure_reads_requests_once(spark, database):
    """Also when they come from a table that loses the households first."""
    read = spark.sparkContext.accumulator(0)
    count = F.udf(lambda luid: read.add(1) or luid, "string").asNondeterministic()
    for name in ("first", "second", "empty"):
        spark.createDataFrame([("1",), ("2",), ("2",), (None,)], "luid string").where(F.lit(name != "empty")).write.saveAsTable(f"{database}.{name}")
    requests = spark.table(f"{database}.first").where("luid = '2'").select(count("luid").alias("luid"))
    report = erase_households(spark, database, requests, dict.fromkeys(("first", "second", "empty"), "luid"))
    assert [tuple(row) for row in report.collect()] == [("first", 1, 2, 2), ("second", 1, 2, 2), ("empty", 0, 0, 0)]
    assert read.value == 2


def test_erasure_does_not_shuffle_tables_for_a_short_list(spark, database, monkeypatch):
    """Although the list comes from a large table."""
    plans = []

    def swap(df, *names):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return swap_named_table(df, *names)

    monkeypatch.setattr("hhreach.operators.erasure.swap_named_table", swap)
    spark.range(9).selectExpr("cast(id as string) as luid").write.saveAsTable(f"{database}.events")
    requests = spark.range(10_000_000).where("id % 5000000 = 2").selectExpr("cast(id as string) as luid")
    assert [tuple(row) for row in erase_households(spark, database, requests, {"events": "luid"}).collect()] == [("events", 1, 1, 8)]
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning(luid" not in plans[0].partition("InMemoryRelation")[0]


@pytest.mark.parametrize("stopped_after", ["write", "first name", "second name"])
def test_swap_is_completed_after_a_stop(spark, database, stopped_after):
    spark.range(5).write.saveAsTable(f"{database}.kept")
    spark.range(3).write.saveAsTable(f"{database}.kept_new")
    if stopped_after != "write":
        spark.sql(f"ALTER TABLE {database}.kept RENAME TO {database}.kept_old")
    if stopped_after == "second name":
        spark.sql(f"ALTER TABLE {database}.kept_new RENAME TO {database}.kept")
    finish_swap(spark, database, "kept")
    assert spark.table(f"{database}.kept").count() == (5 if stopped_after == "write" else 3)
    assert [row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()] == ["kept"]
    assert swap_named_table(spark.table(f"{database}.kept").where("id > 0"), database, "kept").count() == (4 if stopped_after == "write" else 2)
