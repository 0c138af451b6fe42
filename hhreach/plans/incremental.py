"""Incremental jobs: load-batch merges of attributed sales, reach from stored sketches, profile upserts."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhreach.functions.expressions import in_window
from hhreach.operators.approximate import GROUP_COLUMNS, approx_segment_reach, merge_sketches, reach_sketches
from hhreach.operators.attribution import matched_credits
from hhreach.operators.exposure import qualifying_rows
from hhreach.operators.incremental import (
    DAILY_SALES_KEYS,
    _commit,
    _mark_id,
    MAX_LAYERS,
    add_sales_batch,
    commit_layer,
    current_version,
    last_mark,
    store_layers,
    stored_sales,
    sum_sales,
    upsert_profiles,
)
from hhreach.operators.households import household_profile
from hhreach.params import RunParams
from hhreach.plans.context import RunContext
from hhreach.schemas import SALES_KEYS
from hhreach.sources.sinks import output_root

_UTC = dt.timezone.utc


def _store_for(spark: SparkSession, data_dir: str, name: str, output_dir: str | None, *selection: object) -> str:
    """Folder of the store for one input folder and selection, whatever the run date."""
    source = hashlib.sha1("|".join(map(str, (data_dir.rstrip("/"), *selection))).encode()).hexdigest()[:12]
    return f"{(output_dir or output_root(spark)).rstrip('/')}/{name}/{source}"


def monthly_marks(spark: SparkSession, loaded: DataFrame) -> list[dt.datetime]:
    """Month-start marks between the first and the last arrival, and the last arrival itself."""
    row = loaded.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return [dt.datetime(1970, 1, 1, tzinfo=_UTC)]
    lo, hi = row["lo"].astimezone(_UTC), row["hi"].astimezone(_UTC)
    marks = []
    year, month = lo.year, lo.month
    while True:
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
        mark = dt.datetime(year, month, 1, tzinfo=_UTC)
        if mark >= hi:
            return [*marks, hi]
        marks.append(mark)


def _at(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=_UTC) + dt.timedelta(microseconds=micros)


def sales_batch(ctx: RunContext, after: int | None, upto: int | None) -> DataFrame:
    """Daily sums per key of the credits that arrived in (after, upto], as micros marks.

    Without ``upto``, those of the credits that have no arrival time.  Arrival times are
    compared with timestamp literals, so the scan skips other files and row groups.
    """
    loaded = F.col("loaded_at")
    in_batch = loaded.isNull() if upto is None else loaded <= F.lit(_at(upto))
    if after is not None:
        in_batch = in_batch & (loaded > F.lit(_at(after)))
    credits = matched_credits(ctx.table("attributed_transactions").where(in_batch), ctx.cmap, ctx.params,
                              columns=(*SALES_KEYS[2:], "transaction_date", "attributed_amount"), window=False)
    return sum_sales(credits, DAILY_SALES_KEYS)


def incremental_attributed_sales_merge(spark: SparkSession, data_dir: str,
                                       marks: list[dt.datetime] | None = None,
                                       params: RunParams | None = None,
                                       output_dir: str | None = None) -> DataFrame:
    """Merge credits into the stored attributed sales table one load batch at a time.

    Each batch takes the credits that arrived after the store's last mark and
    up to the next mark, adds their sums by key and day as a layer and records the new mark
    with it.  A mark never lies beyond the newest arrival merged, so
    credits that arrive later are always after it.  Batches already recorded are
    skipped, so a rerun after a stop continues where the last committed batch ended.

    The store holds all dates and the window is applied when it is read, so the next
    day's run goes on from the last one.  Credits without an arrival time are summed anew
    in each run and added.  After the last mark the result equals a full recompute.
    """
    ctx = RunContext(spark, data_dir, params)
    ctx.require("attributed_transactions", "subcampaigns", "campaigns")
    store = _store_for(spark, data_dir, "attributed_sales_store", output_dir, ctx.params.strategy)
    arrivals = monthly_marks(spark, ctx.table("attributed_transactions"))
    done, layers = store_layers(spark, store)
    for mark in marks or arrivals:
        upto = min(_mark_id(mark), _mark_id(arrivals[-1]))
        if done is not None and upto <= done:
            continue
        layers = add_sales_batch(spark, store, layers, sales_batch(ctx, done, upto), upto)
        done = upto
    daily = stored_sales(spark, store, layers).unionByName(sales_batch(ctx, None, None))
    return sum_sales(daily.where(in_window("transaction_date", ctx.params)))


def _content(table: DataFrame) -> str:
    """A number that changes with any row of a table, but not with their order."""
    return str(table.agg(F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()[0])


def approx_exposure_reach_by_segment(spark: SparkSession, data_dir: str, params: RunParams | None = None,
                                     output_dir: str | None = None) -> DataFrame:
    """Exposure report counts estimated with stored distinct-count sketches, one per day and segment.

    A run sketches only impressions that arrived since the last one, and those without an
    arrival time; all others are read as sketches.  The window is applied to the sketches' days,
    so runs of other dates share them.  Each selection of campaigns and categories has
    sketches of its own, and a change of the persons starts them anew.
    """
    ctx = RunContext(spark, data_dir, params)
    store = _store_for(spark, data_dir, "reach_sketches", output_dir, ctx.params.campaign_ids, ctx.params.categories, _content(ctx.table("persons")))
    done, layers = store_layers(spark, store)
    rows = qualifying_rows(ctx.feeds, ctx.params, columns=("luid", "event_date", "loaded_at"), window=False)
    since = F.col("loaded_at") > F.lit(_at(done)) if done is not None else F.col("loaded_at").isNotNull()
    newest = rows.where(since).agg(F.max(F.unix_micros("loaded_at"))).first()[0]

    def stored() -> DataFrame:
        return spark.read.parquet(*(f"{store}/v={layer}" for layer in layers))

    if newest is not None:
        batch = reach_sketches(rows.where(since & (F.col("loaded_at") <= F.lit(_at(newest)))), ctx.profile)
        if len(layers) >= MAX_LAYERS:
            batch, layers = merge_sketches(stored().unionByName(batch), "event_date", *GROUP_COLUMNS), []
        layers = commit_layer(spark, store, layers, batch, newest)
    sketches = reach_sketches(rows.where(F.col("loaded_at").isNull()), ctx.profile)
    if layers:
        sketches = stored().unionByName(sketches)
    return approx_segment_reach(sketches.where(in_window("event_date", ctx.params)))


PROFILE_SCHEMA = ("luid string, ranked bigint, gender string, income string, education string, "
                  "state_code string, age string, marital_status string, household_size bigint, "
                  "number_children bigint")


def incremental_profile_upsert(spark: SparkSession, previous_persons: DataFrame,
                               current_persons: DataFrame, store: str) -> DataFrame:
    """Bring the stored profile table of ``previous_persons`` up to ``current_persons``.

    Only households whose person rows changed are recomputed and merged; the
    result is committed as the store's next version and returned.  Applying
    the same change twice gives the same table, since changed households are
    always recomputed from their current rows.
    """
    stored = current_version(spark, store, PROFILE_SCHEMA)
    updated = upsert_profiles(stored, previous_persons, current_persons)
    version = (last_mark(spark, store) or 0) + 1
    _commit(spark, store, updated, version)
    return spark.read.parquet(f"{store}/v={version}")


def store_profile(spark: SparkSession, persons: DataFrame, store: str) -> DataFrame:
    """Commit the profile of ``persons`` as the store's next version and return it."""
    version = (last_mark(spark, store) or 0) + 1
    _commit(spark, store, household_profile(persons), version)
    return spark.read.parquet(f"{store}/v={version}")
