"""Attributed sales: credited purchases matched to current sub-campaigns.

A credit belongs to every current sub-campaign row whose number equals its
``subcampaign_ref`` read as an integer.  Only one attribution strategy and
the trailing window count.  A reference that is present but not integer
text stops the job, as a strict cast would, but only for credits that pass
the strategy and window filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hhreach.functions.expressions import in_window, parse_int
from hhreach.params import RunParams
from hhreach.schemas import SALES_KEYS

BAD_REFERENCE = "subcampaign_ref is not an integer: "


def qualifying_credits(transactions: DataFrame, params: RunParams) -> Column:
    """Predicate of credits that count for a run: strategy and window."""
    return (F.col("attribution_strategy") == F.lit(params.strategy)) & in_window(
        "transaction_date", params)


def strict_reference(qualifies: Column) -> Column:
    """subcampaign_ref as bigint; raises for non-integer text on a qualifying row.

    The qualifying predicate is part of the expression itself, so however
    Catalyst orders filter conjuncts, a bad reference on a row that does not
    qualify never raises.
    """
    ref = F.col("subcampaign_ref")
    parsed = parse_int(ref)
    return (F.when(ref.isNull(), F.lit(None).cast("long"))
             .when(parsed.isNotNull(), parsed)
             .when(qualifies, F.raise_error(F.concat(F.lit(BAD_REFERENCE), ref.cast("string")))
                   .cast("long"))
             .otherwise(F.lit(None).cast("long")))


def matched_credits(transactions: DataFrame, cmap: DataFrame, params: RunParams | None,
                    columns: tuple[str, ...] = ("luid", "sales_channel", "itemset_priority",
                                                "attributed_amount"), window: bool = True) -> DataFrame:
    """Credit rows joined to the campaign map, before any summing.

    Every match counts once, so a number with tied current rows repeats its
    credits.  ``params=None`` keeps every strategy and date (references are
    then read leniently), and ``window=False`` every date of the strategy.  Output: campaign_name, campaign_id and ``columns``.
    """
    if params is None:
        credits = transactions.select(
            parse_int("subcampaign_ref").alias("_ref"), *columns)
    else:
        qualifies = qualifying_credits(transactions, params)
        wanted = qualifies if window else F.col("attribution_strategy") == F.lit(params.strategy)
        credits = transactions.where(wanted).select(
            strict_reference(qualifies).alias("_ref"), *columns)
    matched = credits.join(
        cmap.select(F.col("subcampaign_number").alias("_ref"), "campaign_id", "campaign_name"),
        "_ref", "inner")
    return matched.select("campaign_name", "campaign_id", *columns)


def attributed_sales(transactions: DataFrame, cmap: DataFrame, params: RunParams) -> DataFrame:
    """Sum of one strategy's credits in the window per campaign, luid, channel and priority."""
    credits = matched_credits(transactions, cmap, params)
    return credits.groupBy(*SALES_KEYS).agg(
        F.sum("attributed_amount").cast("decimal(28,2)").alias("attributed_amount"))
