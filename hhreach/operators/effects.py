"""What campaigns bring about: sales by ad feed, and sales beyond those of unexposed households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hhreach.functions.expressions import real_luid

#: Days before a purchase in which an impression may have led to it.
TOUCH_DAYS = 14


def feed_sales_credit(touches: DataFrame, credits: DataFrame, days: int = TOUCH_DAYS) -> DataFrame:
    """Credited sales per campaign, split equally over the feeds and days on which buyers saw it.

    ``touches`` holds (luid, campaign_id, event_date, _feed) with feed 0 for display and 1 for
    the other; ``credits`` (luid, campaign_id, transaction_date, attributed_amount).  Both are
    collapsed to one row per household, campaign and day, and a window over the last ``days``
    days counts the touches.  So no household is joined with itself, however active it is.
    """
    keys = ["campaign_id", "luid", "day"]
    seen = touches.where(real_luid("luid")).select(
        "campaign_id", "luid", F.col("event_date").alias("day"), (F.col("_feed") == 0).alias("display"),
        (F.col("_feed") == 1).alias("dsp"), F.lit(None).cast("decimal(28,2)").alias("amount"))
    sold = credits.select("campaign_id", "luid", F.col("transaction_date").alias("day"), F.lit(False), F.lit(False),
                          F.coalesce("attributed_amount", F.lit(0)).cast("decimal(28,2)"))
    daily = seen.union(sold).groupBy(*keys).agg(
        F.max("display").cast("int").alias("display"), F.max("dsp").cast("int").alias("dsp"), F.sum("amount").alias("amount"))
    before = (Window.partitionBy("campaign_id", "luid").orderBy(F.unix_date("day")).rangeBetween(-days, 0))
    counted = (daily.withColumns({feed: F.sum(feed).over(before) for feed in ("display", "dsp")})
               .where(F.col("amount").isNotNull()).withColumn("touches", F.col("display") + F.col("dsp")))

    def share(feed: str) -> Column:
        part = F.when(F.col("touches") > 0, F.col("amount").cast("double") * F.col(feed) / F.col("touches"))
        return F.coalesce(F.sum(part), F.lit(0.0)).alias(f"{feed}_sales")

    untouched = F.sum(F.when(F.col("touches") == 0, F.col("amount")))
    return counted.groupBy("campaign_id").agg(
        share("display"), share("dsp"), F.coalesce(untouched, F.lit(0)).cast("decimal(28,2)").alias("untouched_sales"))


def incremental_sales(exposures: DataFrame, sales: DataFrame, campaigns: DataFrame, profile: DataFrame,
                      strata: tuple[str, ...] = ("income", "age")) -> DataFrame:
    """Sales that each campaign caused, by comparing exposed with unexposed households of the same stratum.

    ``exposures`` holds (luid, campaign_id) rows, ``sales`` (luid, campaign_id,
    attributed_amount).  Figures of unexposed households are totals minus exposed ones, and
    households without exposure or sales enter by their number only, so campaigns are never
    paired with households that have nothing to do with them.
    """
    seen = exposures.select("campaign_id", "luid", F.lit(True).alias("exposed"), F.lit(None).cast("decimal(28,2)").alias("amount"))
    sold = sales.select("campaign_id", "luid", F.lit(False), F.col("attributed_amount").cast("decimal(28,2)"))
    households = (seen.union(sold).groupBy("campaign_id", "luid")
                  .agg(F.max("exposed").alias("exposed"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
                  .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
                  .join(profile.select("luid", *strata), "luid"))
    amount = F.col("amount").cast("double")
    groups = households.groupBy("campaign_id", *strata).agg(
        F.count_if("exposed").alias("n"), F.sum(F.when(F.col("exposed"), F.col("amount"))).alias("exposed_sales"),
        F.sum("amount").alias("all_sales"), F.sum(amount * amount).alias("squares")).where("n > 0")
    sizes = profile.groupBy(*strata).agg(F.count("*").alias("households"))
    compared = groups.join(sizes, list(strata)).withColumn("m", F.col("households") - F.col("n")).where("m > 0")
    total = F.col("all_sales").cast("double")
    variance = F.greatest(F.col("squares") - total * total / F.col("households"), F.lit(0.0)) / (F.col("households") - 1)
    expected = F.col("n") * (F.col("all_sales") - F.col("exposed_sales")).cast("double") / F.col("m")
    return (compared.groupBy("campaign_id").agg(
                F.sum("n").alias("exposed_hhs"), F.sum("exposed_sales").cast("decimal(28,2)").alias("exposed_sales"),
                F.sum(expected).alias("expected_sales"),
                F.sqrt(F.sum(F.col("n") * F.col("n") * variance * (1 / F.col("n") + 1 / F.col("m")))).alias("std_error"))
            .select("campaign_id", "exposed_hhs", "exposed_sales", "expected_sales",
                    (F.col("exposed_sales").cast("double") - F.col("expected_sales")).alias("incremental_sales"), "std_error"))
