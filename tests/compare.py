"""Helpers that compare a Spark result with an independent DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import functools
import os
import re
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

from hhreach.plans import BLOCKS, blocks, reporting
from hhreach.sources.tables import INPUT_TABLES


@functools.cache
def block_table(data_dir: str, name: str) -> str:
    """Files of what a building-block job returns over a data folder."""
    spark = SparkSession.getActiveSession()
    folder = tempfile.mkdtemp(prefix="hhreach-blocks-")
    if hasattr(reporting, name):
        table = getattr(reporting, name)(spark, data_dir, output_dir=f"{folder}/out")
    else:
        table = getattr(blocks, name)(spark, data_dir)
    table.write.parquet(f"{folder}/{name}")
    return f"{folder}/{name}/*.parquet"


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name in BLOCKS:
        if re.search(rf"\b{name}\b", sql):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{block_table(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, places: int = 6) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    got_cols = spark_df.columns
    exp_cols, exp_rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in exp_cols], (got_cols, exp_cols)
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    exp = normalise(exp_rows, places)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(exp.values())
