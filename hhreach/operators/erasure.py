"""Removing households from stored tables on request."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hhreach.sources.catalog import finish_swap, swap_named_table
from hhreach.sources.sinks import cut_lineage

#: Column that names the household in each stored table.
HOUSEHOLD_COLUMNS = {"persons": "household_id", "attributed_transactions": "luid", "impressions_display": "luid",
                     "impressions_dsp": "luid", "household_profile": "luid"}


def erase_households(spark: SparkSession, database: str, requests: DataFrame,
                     columns: Mapping[str, str] = HOUSEHOLD_COLUMNS) -> DataFrame:
    """Remove the households of ``requests`` (luid) from named tables and report what went.

    Ids match as exact text; rows without an id stay.  Each table is written anew beside the
    old one and then takes its name, so readers see the table before or after, never a part.
    A table that holds none of the households is left as it is: a run after a stop goes on
    with the tables still to do, and another run with the same requests removes nothing.
    The requests are read once, so they may come from the tables that the run changes.

    Returns ``table_name``, ``erased_hhs``, ``erased_rows`` and ``kept_rows`` per table.
    """
    wanted = cut_lineage(requests.where("luid is not null").select(F.col("luid").alias("_requested")).distinct()).persist()
    # Once counted, its size is known, and Spark sends a short list to the tables instead of shuffling them.
    wanted.count()
    report = []
    try:
        for name, column in columns.items():
            finish_swap(spark, database, name)
            table = spark.table(f"`{database}`.`{name}`")
            requested = F.col(column).cast("string") == F.col("_requested")
            # One group for each household to remove, and one without a name for all rows that stay.
            found = table.join(wanted, requested, "left").groupBy("_requested").count()
            households, rows, kept = found.selectExpr("count(_requested)", "coalesce(sum(count) filter (where _requested is not null), 0)",
                                                      "coalesce(sum(count) filter (where _requested is null), 0)").first()
            if rows:
                swap_named_table(table.join(wanted, requested, "left_anti"), database, name)
            report.append((name, households, rows, kept))
    finally:
        wanted.unpersist()
    return spark.createDataFrame(report, "table_name string, erased_hhs long, erased_rows long, kept_rows long")
