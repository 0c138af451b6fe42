"""Incremental maintenance of stored tables: attributed sales and profiles.

Stores are folders of immutable versions.  A new version is written whole
and only then recorded in the store's log, so a run that stops midway
leaves the previous version current and a rerun rewrites the same version.
A version of the profiles is a whole table; sales and reach sketches are merged from
several layers, one for each batch.  Folders that the newest log entry doesn't name are no longer
read and can be deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hhreach.operators.households import household_profile
from hhreach.schemas import PROFILE_COLUMNS, SALES_KEYS

MARK_LOG = "_marks"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _mark_id(mark: dt.datetime) -> int:
    """Microseconds since the epoch of a (UTC) mark, used as the version name."""
    if mark.tzinfo is None:
        mark = mark.replace(tzinfo=dt.timezone.utc)
    return (mark - _EPOCH) // dt.timedelta(microseconds=1)


def last_mark(spark: SparkSession, store: str) -> int | None:
    """The newest committed mark of a store, or None for an empty store."""
    try:
        log = spark.read.parquet(f"{store}/{MARK_LOG}")
    except AnalysisException:
        return None
    row = log.agg(F.max("mark")).first()
    return None if row is None else row[0]


def current_version(spark: SparkSession, store: str, schema: str) -> DataFrame:
    mark = last_mark(spark, store)
    if mark is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{store}/v={mark}")


def _commit(spark: SparkSession, store: str, table: DataFrame, mark: int) -> None:
    table.write.mode("overwrite").parquet(f"{store}/v={mark}")
    spark.createDataFrame([(mark,)], "mark bigint").write.mode("append").parquet(
        f"{store}/{MARK_LOG}")


DAILY_SALES_KEYS = (*SALES_KEYS, "transaction_date")
DAILY_SALES_SCHEMA = ("campaign_name string, campaign_id string, luid string, sales_channel string, "
                      "itemset_priority string, transaction_date date, attributed_amount decimal(28,2)")
LAYER_LOG = "_layers"
# Batches kept side by side before they are merged into one layer.
MAX_LAYERS = 32


def sum_sales(rows: DataFrame, keys: Sequence[str] = SALES_KEYS) -> DataFrame:
    """Amounts summed by key; NULL key parts are equal, and amounts that are all NULL stay NULL."""
    return rows.groupBy(*keys).agg(F.sum("attributed_amount").cast("decimal(28,2)").alias("attributed_amount"))


def store_layers(spark: SparkSession, store: str) -> tuple[int | None, list[int]]:
    """Arrival time, in microseconds, up to which a layered store holds all rows, and its layers."""
    try:
        log = spark.read.parquet(f"{store}/{LAYER_LOG}")
    except AnalysisException:
        return None, []
    newest = log.agg(F.max_by(F.struct("mark", "layers"), "mark").alias("x")).first()["x"]
    return newest["mark"], list(newest["layers"])


def stored_sales(spark: SparkSession, store: str, layers: Sequence[int]) -> DataFrame:
    """Rows of ``layers``; a key can have one in each of them."""
    if not layers:
        return spark.createDataFrame([], DAILY_SALES_SCHEMA)
    return spark.read.schema(DAILY_SALES_SCHEMA).parquet(*(f"{store}/v={layer}" for layer in layers))


def add_sales_batch(spark: SparkSession, store: str, layers: Sequence[int], batch: DataFrame, mark: int) -> list[int]:
    """Add the daily sums of one batch to the store's ``layers``, commit it under ``mark`` and return the new layers.

    A batch costs what it holds, not what the store holds.  Every ``MAX_LAYERS`` batches the
    layers are merged with the new one, so reading never meets more of them.
    """
    if len(layers) >= MAX_LAYERS:
        batch, layers = sum_sales(stored_sales(spark, store, layers).unionByName(batch), DAILY_SALES_KEYS), []
    return commit_layer(spark, store, layers, batch, mark)


def commit_layer(spark: SparkSession, store: str, layers: Sequence[int], batch: DataFrame, mark: int) -> list[int]:
    """Write ``batch`` as the store's next layer and record it beside ``layers``."""
    layers = [*layers, mark]
    batch.write.mode("overwrite").parquet(f"{store}/v={mark}")
    entry = spark.range(1).select(F.lit(mark).cast("long").alias("mark"), F.array(*map(F.lit, layers)).cast("array<bigint>").alias("layers"))
    entry.coalesce(1).write.mode("append").parquet(f"{store}/{LAYER_LOG}")
    return layers


def household_fingerprints(persons: DataFrame) -> DataFrame:
    """Order-independent fingerprint of each household's person rows (repeats count)."""
    # Hashes skip NULLs, so each column's NULL flag is hashed too.
    cols = [x for c in persons.columns for x in (F.col(c), F.col(c).isNull())]
    h1 = F.xxhash64(*cols).cast("decimal(20,0)")
    h2 = F.hash(*cols).cast("decimal(20,0)")
    return (persons.where(F.col("household_id").isNotNull()).groupBy("household_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")))


def changed_households(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Household ids whose multiset of person rows differs between two snapshots."""
    p = household_fingerprints(previous).alias("p")
    c = household_fingerprints(current).alias("c")
    joined = p.join(c, F.col("p.household_id") == F.col("c.household_id"), "full_outer")
    same = (F.col("p._rows").eqNullSafe(F.col("c._rows")) & F.col("p._h1").eqNullSafe(F.col("c._h1"))
            & F.col("p._h2").eqNullSafe(F.col("c._h2")))
    return (joined.where(~same)
            .select(F.coalesce(F.col("p.household_id"), F.col("c.household_id")).alias("household_id")))


def upsert_profiles(stored_profile: DataFrame, previous: DataFrame, current: DataFrame) -> DataFrame:
    """Stored profiles with every changed household recomputed from its current rows.

    Households that lost all rows disappear; unchanged households keep their
    stored row untouched.
    """
    changed = changed_households(previous, current)
    changed_luids = changed.select(F.col("household_id").cast("string").alias("luid"))
    fresh = household_profile(current.join(changed, "household_id", "left_semi"))
    kept = stored_profile.join(changed_luids, "luid", "left_anti")
    return kept.select(*PROFILE_COLUMNS).unionByName(fresh.select(*PROFILE_COLUMNS))
