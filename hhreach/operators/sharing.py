"""Merging small demographic groups, so that a report can leave the house."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.schemas import SEGMENT_COLUMNS
from hhreach.sources.sinks import cut_lineage

#: Households that a group must have to be shown.
MIN_HOUSEHOLDS = 50


def shareable_groups(segments: DataFrame, minimum: int = MIN_HOUSEHOLDS) -> DataFrame:
    """Groups of at least ``minimum`` households from ``segments`` (segment columns, unique_hhs).

    Groups that are too small lose their last column and are merged with those that then look
    the same, until they are large enough or no column is left.  What remains below
    ``minimum`` after that is withheld.  Works on counts of segments only, whose number does
    not grow with the households.
    """
    left = cut_lineage(segments.groupBy(*SEGMENT_COLUMNS).agg(F.sum("unique_hhs").alias("unique_hhs")))
    shown = None
    for kept in range(len(SEGMENT_COLUMNS), -1, -1):
        columns = SEGMENT_COLUMNS[:kept]
        if kept < len(SEGMENT_COLUMNS):
            left = left.groupBy(*columns).agg(F.sum("unique_hhs").alias("unique_hhs"))
        dropped = [F.lit(None).cast(segments.schema[c].dataType).alias(c) for c in SEGMENT_COLUMNS[kept:]]
        level = left.where(F.col("unique_hhs") >= minimum).select(F.lit(kept).cast("long").alias("kept"), *columns, *dropped, "unique_hhs")
        shown = level if shown is None else shown.unionByName(level)
        left = left.where(F.col("unique_hhs") < minimum)
    return shown
