"""Exposure: households that saw a selected campaign in either impression feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hhreach.functions.expressions import in_window, real_luid
from hhreach.params import RunParams

PAIR = ("luid", "campaign_id")


def impression_filter(params: RunParams, categories: bool = True, window: bool = True,
                      campaigns: bool = True) -> Column:
    """Row predicate of a qualifying impression: window, real luid, campaign and category.

    Matching is exact text.  ``None`` lists mean no condition; an empty list
    selects nothing.
    """
    cond = real_luid("luid")
    if window:
        cond = cond & in_window("event_date", params)
    if campaigns and params.campaign_ids is not None:
        cond = cond & (F.col("campaign_id").isin(list(params.campaign_ids))
                       if params.campaign_ids else F.lit(False))
    if categories and params.categories is not None:
        cond = cond & (F.col("category_name").isin(list(params.categories))
                       if params.categories else F.lit(False))
    return cond


def qualified_impressions(feed: DataFrame, params: RunParams) -> DataFrame:
    """Distinct (luid, campaign_id) pairs of one feed that pass the filter."""
    return feed.where(impression_filter(params)).select(*PAIR).distinct()


def qualifying_rows(feeds: Sequence[DataFrame], params: RunParams,
                    columns: Sequence[str] = PAIR, tag: str | None = None,
                    **filter_options: bool) -> DataFrame:
    """Union of the qualifying rows of every feed, projected to ``columns``.

    With ``tag`` a column of that name numbers the feed each row came from.
    """
    cond = impression_filter(params, **filter_options)
    parts = []
    for i, feed in enumerate(feeds):
        part = feed.where(cond).select(*columns)
        if tag is not None:
            part = part.withColumn(tag, F.lit(i))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def exposed_households(feeds: Sequence[DataFrame], params: RunParams) -> DataFrame:
    """Distinct exposed (luid, campaign_id) pairs across all feeds.

    One ``distinct`` after the union: a single shuffle, with map-side
    de-duplication before it.
    """
    return qualifying_rows(feeds, params).distinct()


def exposed_luids(feeds: Sequence[DataFrame], params: RunParams) -> DataFrame:
    """Distinct exposed households, whatever the campaign."""
    return qualifying_rows(feeds, params, columns=("luid",)).distinct()


def exposure_hierarchy(exposed: DataFrame, campaigns: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Exposed pairs with campaign name and every matching distinct hierarchy row."""
    named = exposed.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left")
    return (named.join(hierarchy.distinct(), "campaign_name", "left")
            .select("luid", "campaign_id", "campaign_name", "advertiser_name", "start_date",
                    "end_date", "division_L0", "department_L1", "category_L2",
                    "subcategory_L3"))


def household_exposure_summary(feeds: Sequence[DataFrame], params: RunParams) -> DataFrame:
    """First and last exposure, exposure days and impressions per (luid, campaign_id).

    Exact repeated rows of a feed count once.  Each level aggregates
    partially before its shuffle, so a very active household does not skew a
    task.
    """
    cols = ("luid", "campaign_id", "category_name", "event_date", "impression_count",
            "loaded_at")
    rows = qualifying_rows(feeds, params, columns=cols, tag="_feed").distinct()
    daily = rows.groupBy("luid", "campaign_id", "event_date").agg(
        F.sum("impression_count").alias("impressions"))
    return daily.groupBy("luid", "campaign_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("exposure_days"),
        F.sum("impressions").cast("long").alias("impressions"),
    )
