"""Streaming attributed sales: running totals per campaign and household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from hhreach.operators.attribution import matched_credits
from hhreach.operators.incremental import sum_sales
from hhreach.params import RunParams
from hhreach.schemas import SALES_KEYS

TRANSACTION_SCHEMA = ("luid string, subcampaign_ref string, sales_channel string, "
                      "itemset_priority string, attributed_amount decimal(18,2), "
                      "attribution_strategy string, transaction_date date, loaded_at timestamp")
TOTALS_SCHEMA = ("campaign_name string, campaign_id string, luid string, sales_channel string, "
                 "itemset_priority string, attributed_amount decimal(28,2)")
# So many batches are merged into one layer, so many of these layers into one again, and so on.
MERGED_BATCHES = 16


def _span(batch_id: int) -> int:
    """How many batches, the last of them ``batch_id``, the layer of that number holds."""
    span = 1
    while (batch_id + 1) % (span * MERGED_BATCHES) == 0:
        span *= MERGED_BATCHES
    return span


def _layers(first: int, last: int) -> list[int]:
    """Numbers of the layers that together hold the batches from ``first`` to ``last``."""
    found = []
    while last >= first:
        found.append(last)
        last -= _span(last)
    return found


def _stored(spark: SparkSession, sink: str, layers: list[int]) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(*(f"{sink}/layers/{layer}" for layer in layers))


def attributed_sales_stream(spark: SparkSession, folder: str, cmap: DataFrame, sink: str,
                            checkpoint: str, params: RunParams | None = None,
                            files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Maintain attributed sales in ``sink`` as credit files land in ``folder``.

    Credits join the static campaign map as they arrive, and each micro-batch adds its sums to
    the totals in ``sink`` as a layer, so no totals are held in memory between batches.  Layers
    are merged now and then, which keeps their number small.  Replaying a micro-batch after a
    stop rewrites the same layer, so nothing is counted twice.  Read the sink with
    :func:`attributed_sales_totals`.
    """
    params = params or RunParams()
    reader = spark.readStream.schema(TRANSACTION_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    credits = matched_credits(reader.parquet(folder), cmap, params)

    def add_sums(batch: DataFrame, batch_id: int) -> None:
        merged = _layers(batch_id + 1 - _span(batch_id), batch_id - 1)
        rows = batch.unionByName(_stored(batch.sparkSession, sink, merged)) if merged else batch
        sum_sales(rows).write.mode("overwrite").parquet(f"{sink}/layers/{batch_id}")
        # Written last: readers take the layers up to this batch.
        spark.range(1).select(F.lit(batch_id).cast("long").alias("last")).coalesce(1).write.mode("overwrite").parquet(
            f"{sink}/state/batch={batch_id}")

    writer = (credits.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(add_sums))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def attributed_sales_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The total of every key after the last batch that :func:`attributed_sales_stream` has added to ``sink``."""
    try:
        last = spark.read.parquet(f"{sink}/state").agg(F.max("last")).first()[0]
    except AnalysisException:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return sum_sales(_stored(spark, sink, _layers(0, last)))
