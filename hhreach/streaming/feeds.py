"""Streaming exposure: distinct exposed pairs and on-time daily reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from hhreach.functions.expressions import real_luid, utc_midnight_micros
from hhreach.operators.exposure import impression_filter
from hhreach.params import RunParams

FEED_SCHEMA = ("luid string, campaign_id string, category_name string, event_date date, "
               "impression_count bigint, loaded_at timestamp")


def feed_stream(spark: SparkSession, folders: Sequence[str], schema: str = FEED_SCHEMA,
                files_per_trigger: int | None = None) -> DataFrame:
    """Union of the impression files landing in ``folders``, read as one stream."""
    out = None
    for folder in folders:
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        part = reader.parquet(folder)
        out = part if out is None else out.unionByName(part)
    return out


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool,
           mode: str = "append", foreach_batch=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format("parquet").option("path", sink).start()


def exposed_households_stream(spark: SparkSession, folders: Sequence[str], sink: str,
                              checkpoint: str, params: RunParams | None = None,
                              files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the distinct exposed (luid, campaign_id) pairs of all feeds in ``sink``.

    A pair is written the first time it qualifies and never again: the
    stream's de-duplication state remembers every pair, and the Parquet sink
    commits each micro-batch exactly once.
    """
    params = params or RunParams()
    rows = feed_stream(spark, folders, files_per_trigger=files_per_trigger)
    pairs = rows.where(impression_filter(params)).select("luid", "campaign_id").dropDuplicates(
        ["luid", "campaign_id"])
    return _start(pairs, sink, checkpoint, available_now)


ALLOWANCE_DAYS = 7


def on_time(event_date: str = "event_date", loaded_at: str = "loaded_at", days: int = ALLOWANCE_DAYS):
    """Arrived before the midnight (UTC) that begins event_date + days + 1."""
    cutoff = utc_midnight_micros(F.date_add(F.col(event_date), days + 1))
    return F.coalesce(F.unix_micros(F.col(loaded_at)) < cutoff, F.lit(False))


_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000
_KEYS = ["campaign_id", "event_date"]
_HOUSEHOLDS = "campaign_id string, event_date date, luid string"
_ARRIVED = "feed int, loaded_at timestamp"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*(field.split()[0] for field in schema.split(", ")))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _open_slot(batch_id: int) -> str:
    return f"open/{batch_id % 2}"


def daily_reach_stream(spark: SparkSession, folders: Sequence[str], sink: str, checkpoint: str,
                       params: RunParams | None = None, files_per_trigger: int | None = None,
                       available_now: bool = True, days: int = ALLOWANCE_DAYS) -> StreamingQuery:
    """Count on-time households per campaign and day from all feeds, and close days for good.

    Feeds deliver rows in the order of ``loaded_at``, give or take what one micro-batch
    holds.  A day is closed once every feed has delivered rows from after its allowance, so
    a feed that is silent or behind keeps days open.  Closing writes the day's count once and
    forgets its households; only those of open days are kept.  On-time rows that still turn up for
    a closed day count as late.

    Each micro-batch reads what the one before it left and writes to folders of its own, with
    two taking turns for the open households, so repeating a batch changes nothing.

    Every action on a micro-batch reads its files again, so one pass counts late rows and finds how
    far each feed has arrived, one collects the households, and only a batch that closes days has a third.
    """
    params = params or RunParams()
    rows = None
    for number, folder in enumerate(folders):
        feed = feed_stream(spark, [folder], files_per_trigger=files_per_trigger).withColumn("feed", F.lit(number))
        rows = feed if rows is None else rows.unionByName(feed)
    # A micro-batch is always read with all columns of its stream, so unused ones go here.
    rows = rows.select("feed", "loaded_at", *_KEYS, "luid")
    listed = F.lit(True) if params.campaign_ids is None else F.col("campaign_id").isin(list(params.campaign_ids))
    valid = F.col("event_date").isNotNull() & real_luid("luid") & F.col("campaign_id").isNotNull() & listed

    def mark(arrived: DataFrame) -> int:
        """The last midnight (UTC, microseconds) that all feeds have reached; below any date while one is silent."""
        heard, micros = arrived.where("loaded_at is not null").groupBy("feed").agg(F.max(F.unix_micros("loaded_at")).alias("at")).agg(
            F.count("*"), F.min("at")).first()
        return micros - micros % _MICROS_PER_DAY if heard == len(folders) else -2**62

    def collect(batch: DataFrame, batch_id: int) -> None:
        before = f"{sink}/{_open_slot(batch_id - 1)}"
        after = f"{sink}/{_open_slot(batch_id)}"
        arrived = _read(spark, f"{before}/arrived", _ARRIVED)
        households = _read(spark, f"{before}/households", _HOUSEHOLDS)
        closes = utc_midnight_micros(F.date_add("event_date", days + 1))
        closed = mark(arrived)
        counts = on_time(days=days) & (closes > F.lit(closed))
        late = valid & ~counts
        # Rows that are not late have no keys here and only tell how far their feed has arrived.
        batch.groupBy("feed", *(F.when(late, F.col(key)).alias(key) for key in _KEYS)).agg(
            F.count_if(late).alias("late_rows"), F.max("loaded_at").alias("loaded_at")).write.mode("overwrite").parquet(f"{sink}/late/batch={batch_id}")
        arrived.unionByName(_read(spark, f"{sink}/late/batch={batch_id}", _ARRIVED)).groupBy("feed").agg(
            F.max("loaded_at").alias("loaded_at")).write.mode("overwrite").parquet(f"{after}/arrived")
        now = mark(_read(spark, f"{after}/arrived", _ARRIVED))
        known = households.unionByName(batch.where(valid & counts).select(*_KEYS, "luid")).distinct()
        known.where(closes > F.lit(now)).write.mode("overwrite").parquet(f"{after}/households")
        if now > closed:
            known.where(closes <= F.lit(now)).groupBy(*_KEYS).agg(F.count("*").alias("unique_hhs")).write.mode("overwrite").parquet(
                f"{sink}/closed/batch={batch_id}")
        # Written last: names the folder with the open households.
        spark.createDataFrame([(batch_id,)], "last long").write.mode("overwrite").parquet(f"{sink}/state/batch={batch_id}")

    return _start(rows, sink, checkpoint, available_now, foreach_batch=collect)


def daily_reach_result(spark: SparkSession, sink: str, closed_only: bool = False) -> DataFrame:
    """On-time households and late rows per campaign and day; with ``closed_only`` only final days."""
    reach = _read(spark, f"{sink}/closed", "campaign_id string, event_date date, unique_hhs bigint")
    if not closed_only:
        last = _read(spark, f"{sink}/state", "last long").agg(F.max("last")).first()[0]
        if last is not None:
            still = _read(spark, f"{sink}/{_open_slot(last)}/households", _HOUSEHOLDS)
            reach = reach.unionByName(still.groupBy(*_KEYS).agg(F.count("*").alias("unique_hhs")))
    late = (_read(spark, f"{sink}/late", "campaign_id string, event_date date, late_rows bigint").groupBy(*_KEYS)
            .agg(F.sum("late_rows").alias("late_rows")))
    return reach.join(late, _KEYS, "left").select(*_KEYS, "unique_hhs", F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"))
