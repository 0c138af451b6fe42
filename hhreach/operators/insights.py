"""Audience insights built on the report building blocks.

Each function takes prepared DataFrames (profile, exposed pairs, attributed
sales, credits) and returns a lazy DataFrame.  Distinct counts are taken at
the finest grain first and then re-aggregated, so every shuffle is preceded
by map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hhreach.functions.expressions import real_luid
from hhreach.operators.ranking import top_positions
from hhreach.schemas import SEGMENT_COLUMNS

GROUP_COLUMNS = ("ranked", *SEGMENT_COLUMNS)


def _ratio(num, den):
    """num / den as double; NULL when the numerator is NULL or the denominator 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).cast("double")


def category_reach(rows: DataFrame) -> DataFrame:
    """Distinct households, campaigns and impressions per category of qualifying rows."""
    return rows.groupBy("category_name").agg(
        F.count_distinct("luid").cast("long").alias("unique_hhs"),
        F.count_distinct("campaign_id").cast("long").alias("campaigns"),
        F.sum("impression_count").cast("long").alias("impressions"))


def frequency_bucket(n):
    return (F.when(n < 10, n.cast("string"))
             .when(n <= 19, F.lit("10-19"))
             .when(n <= 49, F.lit("20-49"))
             .otherwise(F.lit("50+")))


def impression_frequency_distribution(summary: DataFrame) -> DataFrame:
    """Households and impressions per (campaign, frequency bucket) of exposure summaries."""
    pairs = summary.where(F.col("impressions").isNotNull())
    return pairs.groupBy("campaign_id", frequency_bucket(F.col("impressions")).alias("frequency")).agg(
        F.count(F.lit(1)).cast("long").alias("households"),
        F.sum("impressions").cast("long").alias("impressions"))


def frequency_conversion(summary: DataFrame, sales: DataFrame) -> DataFrame:
    """Buyer rate and sales of exposed pairs per (campaign, frequency bucket).

    A pair (luid, campaign_id) buys when it has an attributed sales row for
    that same campaign.  Sales are summed per pair before the join, so every
    exposed pair meets at most one sales row.
    """
    pairs = summary.where(F.col("impressions").isNotNull()).select(
        "luid", "campaign_id", frequency_bucket(F.col("impressions")).alias("frequency"))
    per_pair = (sales.where(F.col("luid").isNotNull()).groupBy("campaign_id", "luid")
                .agg(F.sum("attributed_amount").alias("_amount"))
                .withColumn("_buyer", F.lit(True)))
    joined = pairs.join(per_pair, ["campaign_id", "luid"], "left")
    per = joined.groupBy("campaign_id", "frequency").agg(
        F.count(F.lit(1)).cast("long").alias("households"),
        F.count_if(F.col("_buyer").isNotNull()).cast("long").alias("buying_hhs"),
        F.sum("_amount").cast("decimal(28,2)").alias("attributed_sales"))
    return per.select("campaign_id", "frequency", "households", "buying_hhs",
                      _ratio(F.col("buying_hhs"), F.col("households")).alias("buyer_rate"),
                      "attributed_sales")


def segment_reach_rollup(audience: DataFrame) -> DataFrame:
    """Households per value of each single segment column, plus an overall row.

    ``audience`` holds one profile row per household.  Each household is
    unpivoted into one row per dimension, so all dimensions come from one
    pass and one aggregation.
    """
    entries = [F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value"))
               for c in SEGMENT_COLUMNS]
    entries.append(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")))
    exploded = audience.select(F.explode(F.array(*entries)).alias("d")).select("d.*")
    return exploded.groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("long").alias("unique_hhs"))


def segment_sales_share(report: DataFrame) -> DataFrame:
    """Each segment's share of sales and of buying households across the report."""
    total_sales = report.select(F.sum("attributed_sales")).scalar()
    total_hhs = report.select(F.sum("unique_hhs")).scalar()
    return report.select(
        *GROUP_COLUMNS, "attributed_sales", "unique_hhs",
        _ratio(F.col("attributed_sales"), total_sales).alias("sales_share"),
        _ratio(F.col("unique_hhs"), total_hhs).alias("hh_share"))


def top_segments_by_sales(report: DataFrame, k: int = 10) -> DataFrame:
    """The k profiled segments with the most sales (ties at the cut kept)."""
    rows = report.where(F.col("ranked").isNotNull() & F.col("attributed_sales").isNotNull())
    top = top_positions(rows, ["attributed_sales", "unique_hhs"], k)
    return top.select("position", *SEGMENT_COLUMNS, "attributed_sales", "unique_hhs")


def reach_by_campaign(pairs: DataFrame) -> DataFrame:
    """Distinct households per campaign from distinct (luid, campaign_id) pairs."""
    return pairs.groupBy("campaign_id").agg(F.count(F.lit(1)).cast("long").alias("exposed_hhs"))


def top_campaigns_by_reach(pairs: DataFrame, campaigns: DataFrame, k: int = 20) -> DataFrame:
    """The k known campaigns reaching the most households (ties at the cut kept)."""
    reach = reach_by_campaign(pairs).join(campaigns.select("campaign_id", "campaign_name"),
                                          "campaign_id", "inner")
    top = top_positions(reach, ["exposed_hhs"], k)
    return top.select("position", "campaign_id", "campaign_name", "exposed_hhs")


def monthly_attributed_sales_trend(credits: DataFrame) -> DataFrame:
    """Sales, buying households and credits per (strategy, campaign, calendar month)."""
    month = F.trunc("transaction_date", "month").alias("month")
    return credits.groupBy("attribution_strategy", "campaign_id", month).agg(
        F.sum("attributed_amount").cast("decimal(28,2)").alias("amount"),
        F.count_distinct("luid").cast("long").alias("buying_hhs"),
        F.count(F.lit(1)).cast("long").alias("credits"))


def buyer_repeat_rate(credits: DataFrame) -> DataFrame:
    """Buyers and buyers active in two or more calendar months, per campaign."""
    per_buyer = (credits.where(real_luid("luid"))
                 .groupBy("campaign_id", "luid")
                 .agg(F.count_distinct(F.trunc("transaction_date", "month")).alias("_months")))
    per_campaign = per_buyer.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.count_if(F.col("_months") >= 2).cast("long").alias("repeat_buyers"))
    return per_campaign.select("campaign_id", "buyers", "repeat_buyers",
                               _ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate"))


def profile_match_rate(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Share of each campaign's exposed households that have a profile."""
    flagged = pairs.join(profile.select("luid", F.lit(True).alias("_profiled")), "luid", "left")
    per = flagged.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("long").alias("exposed_hhs"),
        F.count_if(F.col("_profiled").isNotNull()).cast("long").alias("profiled_hhs"))
    return per.select("campaign_id", "exposed_hhs", "profiled_hhs",
                      _ratio(F.col("profiled_hhs"), F.col("exposed_hhs")).alias("match_rate"))


def _buyer_totals(listed_sales: DataFrame) -> DataFrame:
    return listed_sales.where(F.col("luid").isNotNull()).groupBy("luid").agg(
        F.sum("attributed_amount").alias("_amount"))


def state_reach(exposed_luids: DataFrame, listed_sales: DataFrame, profile: DataFrame) -> DataFrame:
    """Exposed profiled households, buyers and their sales per profile state."""
    exposed = exposed_luids.select("luid", F.lit(True).alias("_exposed"))
    buyers = _buyer_totals(listed_sales).withColumn("_buyer", F.lit(True))
    people = exposed.join(buyers, "luid", "full_outer")
    located = people.join(profile.select("luid", "state_code"), "luid", "inner")
    return located.groupBy("state_code").agg(
        F.count_if(F.col("_exposed").isNotNull()).cast("long").alias("exposed_hhs"),
        F.count_if(F.col("_buyer").isNotNull()).cast("long").alias("buying_hhs"),
        F.sum("_amount").cast("decimal(28,2)").alias("attributed_sales"))


def exposure_by_campaign_segment(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Exposed profiled households per campaign and segment."""
    joined = pairs.join(profile, "luid", "inner")
    return joined.groupBy("campaign_id", *GROUP_COLUMNS).agg(
        F.count(F.lit(1)).cast("long").alias("unique_hhs"))


def campaign_performance_summary(pairs: DataFrame, sales: DataFrame,
                                 campaigns: DataFrame) -> DataFrame:
    """Reach, buyers, their overlap and sales per campaign."""
    exposed = pairs.select("campaign_id", "luid", F.lit(True).alias("_exposed"))
    buyers = (sales.where(real_luid("luid")).select("campaign_id", "luid").distinct()
              .withColumn("_buyer", F.lit(True)))
    people = exposed.join(buyers, ["campaign_id", "luid"], "full_outer")
    counts = people.groupBy("campaign_id").agg(
        F.count_if(F.col("_exposed").isNotNull()).alias("exposed_hhs"),
        F.count_if(F.col("_buyer").isNotNull()).alias("buying_hhs"),
        F.count_if(F.col("_exposed").isNotNull() & F.col("_buyer").isNotNull())
        .alias("exposed_buying_hhs"))
    amounts = sales.groupBy("campaign_id").agg(F.sum("attributed_amount").alias("attributed_sales"))
    both = counts.join(amounts, "campaign_id", "full_outer")
    named = both.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "inner")
    exposed_hhs = F.coalesce(F.col("exposed_hhs"), F.lit(0)).cast("long")
    return named.select(
        "campaign_id", "campaign_name",
        exposed_hhs.alias("exposed_hhs"),
        F.coalesce(F.col("buying_hhs"), F.lit(0)).cast("long").alias("buying_hhs"),
        F.coalesce(F.col("exposed_buying_hhs"), F.lit(0)).cast("long").alias("exposed_buying_hhs"),
        F.col("attributed_sales").cast("decimal(28,2)").alias("attributed_sales"),
        _ratio(F.col("attributed_sales"), exposed_hhs).alias("sales_per_exposed_hh"))


def exposed_buyer_rate(exposed_luids: DataFrame, listed_sales: DataFrame,
                       profile: DataFrame) -> DataFrame:
    """Share of exposed profiled households that bought, per segment."""
    audience = profile.join(exposed_luids.select("luid"), "luid", "left_semi")
    buyers = listed_sales.where(F.col("luid").isNotNull()).select("luid").distinct()
    flagged = audience.join(buyers.withColumn("_buyer", F.lit(True)), "luid", "left")
    per = flagged.groupBy(*GROUP_COLUMNS).agg(
        F.count(F.lit(1)).cast("long").alias("exposed_hhs"),
        F.count_if(F.col("_buyer").isNotNull()).cast("long").alias("buying_hhs"))
    return per.select(*GROUP_COLUMNS, "exposed_hhs", "buying_hhs",
                      _ratio(F.col("buying_hhs"), F.col("exposed_hhs")).alias("buyer_rate"))


def conversion_lift(exposed_luids: DataFrame, listed_sales: DataFrame,
                    profile: DataFrame) -> DataFrame:
    """Buyer rates of exposed and unexposed profiled households per segment, and their ratio.

    Unexposed profiled households serve as the comparison group: lift is the
    exposed buyer rate over the unexposed one.  Each household is flagged by
    two joins on luid against distinct luid sets, then all four counts come
    from one grouped aggregation.
    """
    exposed = exposed_luids.select("luid").distinct().withColumn("_exposed", F.lit(True))
    buyers = (listed_sales.where(F.col("luid").isNotNull()).select("luid").distinct()
              .withColumn("_buyer", F.lit(True)))
    flagged = profile.join(exposed, "luid", "left").join(buyers, "luid", "left")
    seen, bought = F.col("_exposed").isNotNull(), F.col("_buyer").isNotNull()
    per = flagged.groupBy(*GROUP_COLUMNS).agg(
        F.count_if(seen).cast("long").alias("exposed_hhs"),
        F.count_if(seen & bought).cast("long").alias("exposed_buyers"),
        F.count_if(~seen).cast("long").alias("unexposed_hhs"),
        F.count_if(~seen & bought).cast("long").alias("unexposed_buyers"))
    exposed_rate = _ratio(F.col("exposed_buyers"), F.col("exposed_hhs"))
    unexposed_rate = _ratio(F.col("unexposed_buyers"), F.col("unexposed_hhs"))
    return per.select(*GROUP_COLUMNS, "exposed_hhs", "exposed_buyers", "unexposed_hhs",
                      "unexposed_buyers", exposed_rate.alias("exposed_rate"),
                      unexposed_rate.alias("unexposed_rate"),
                      _ratio(exposed_rate, unexposed_rate).alias("lift"))


def feed_overlap_reach(tagged_rows: DataFrame, feeds: int = 2) -> DataFrame:
    """Households per campaign seen only in the first feed, only in the second, or in both.

    ``tagged_rows`` holds (luid, campaign_id, _feed) with _feed 0 or 1.
    """
    per_hh = tagged_rows.groupBy("campaign_id", "luid").agg(
        F.max(F.when(F.col("_feed") == 0, 1).otherwise(0)).alias("_a"),
        F.max(F.when(F.col("_feed") == 1, 1).otherwise(0)).alias("_b"))
    per = per_hh.groupBy("campaign_id").agg(
        F.count_if((F.col("_a") == 1) & (F.col("_b") == 0)).cast("long").alias("display_only"),
        F.count_if((F.col("_a") == 0) & (F.col("_b") == 1)).cast("long").alias("dsp_only"),
        F.count_if((F.col("_a") == 1) & (F.col("_b") == 1)).cast("long").alias("both"))
    return per.select("campaign_id", "display_only", "dsp_only", "both",
                      (F.col("display_only") + F.col("dsp_only") + F.col("both")).alias("total"))


def daily_cumulative_reach(rows: DataFrame) -> DataFrame:
    """New and cumulative distinct households per campaign and day.

    ``rows`` holds qualifying (luid, campaign_id, event_date).  The running
    sum is a window per campaign over its days, at most one row per day.
    """
    first = rows.groupBy("campaign_id", "luid").agg(F.min("event_date").alias("event_date"))
    new = first.groupBy("campaign_id", "event_date").agg(F.count(F.lit(1)).alias("new_hhs"))
    days = rows.select("campaign_id", "event_date").distinct()
    daily = days.join(new, ["campaign_id", "event_date"], "left").select(
        "campaign_id", "event_date", F.coalesce(F.col("new_hhs"), F.lit(0)).cast("long").alias("new_hhs"))
    w = Window.partitionBy("campaign_id").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_hhs", F.sum("new_hhs").over(w).cast("long"))


def post_exposure_conversions(first_exposure: DataFrame, credits: DataFrame,
                              days: int = 14) -> DataFrame:
    """Exposed and converted households and converting sales per campaign.

    ``first_exposure`` holds (luid, campaign_id, first_date); ``credits``
    (luid, campaign_id, transaction_date, attributed_amount).
    """
    daily = (credits.where(F.col("luid").isNotNull() & F.col("transaction_date").isNotNull())
             .groupBy("campaign_id", "luid", "transaction_date")
             .agg(F.sum("attributed_amount").alias("_amount")))
    converting = daily.join(first_exposure, ["campaign_id", "luid"], "inner").where(
        F.col("transaction_date").between(F.col("first_date"), F.date_add("first_date", days)))
    converted = converting.groupBy("campaign_id", "luid").agg(F.sum("_amount").alias("_amount"))
    per_conv = converted.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("converted_hhs"),
        F.sum("_amount").alias("converted_sales"))
    exposed = first_exposure.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("exposed_hhs"))
    out = exposed.join(per_conv, "campaign_id", "left")
    return out.select(
        "campaign_id",
        F.col("exposed_hhs").cast("long").alias("exposed_hhs"),
        F.coalesce(F.col("converted_hhs"), F.lit(0)).cast("long").alias("converted_hhs"),
        F.col("converted_sales").cast("decimal(28,2)").alias("converted_sales"))


def flight_window_sales(credits: DataFrame, hierarchy_distinct: DataFrame) -> DataFrame:
    """Sales inside and outside each campaign's flight dates, per campaign.

    Flight membership is decided once per distinct (campaign name, date) and
    joined back, so the range test never touches individual credits.
    """
    name_days = (credits.where(F.col("campaign_name").isNotNull()
                               & F.col("transaction_date").isNotNull())
                 .select("campaign_name", "transaction_date").distinct())
    flights = hierarchy_distinct.select("campaign_name", "start_date", "end_date")
    in_flight = (name_days.join(flights, "campaign_name", "inner")
                 .where(F.col("transaction_date").between(F.col("start_date"), F.col("end_date")))
                 .select("campaign_name", "transaction_date").distinct()
                 .withColumn("_in_flight", F.lit(True)))
    flagged = credits.join(in_flight, ["campaign_name", "transaction_date"], "left")
    inside = F.col("_in_flight").isNotNull()
    amount = F.col("attributed_amount")
    return flagged.groupBy("campaign_id").agg(
        F.sum(F.when(inside, amount)).cast("decimal(28,2)").alias("in_flight_sales"),
        F.sum(F.when(~inside, amount)).cast("decimal(28,2)").alias("out_of_flight_sales"),
        F.count_distinct(F.when(inside, F.col("luid"))).cast("long").alias("in_flight_hhs"))


ADVERTISER_LEVELS = ("advertiser_name", "division_L0", "department_L1", "category_L2",
                     "subcategory_L3")


def sales_by_advertiser_hierarchy(sales: DataFrame, hierarchy_distinct: DataFrame) -> DataFrame:
    """Sales, buying households and campaigns per advertiser and category path.

    Each campaign name contributes once to each distinct path it has, or to
    the all-NULL path when it has none.
    """
    per_name = sales.groupBy("campaign_name", "campaign_id", "luid").agg(
        F.sum("attributed_amount").alias("_amount"))
    paths = hierarchy_distinct.select("campaign_name", *ADVERTISER_LEVELS).distinct()
    joined = per_name.join(paths, "campaign_name", "left")
    return joined.groupBy(*ADVERTISER_LEVELS).agg(
        F.sum("_amount").cast("decimal(28,2)").alias("attributed_sales"),
        F.count_distinct("luid").cast("long").alias("unique_hhs"),
        F.count_distinct("campaign_id").cast("long").alias("campaigns"))


def retargeting_audience(pairs: DataFrame, listed_sales: DataFrame, profile: DataFrame,
                         income: str = "High") -> DataFrame:
    """Exposed profiled households of one income band that have not bought."""
    buyers = listed_sales.where(F.col("luid").isNotNull()).select("luid")
    candidates = pairs.join(buyers, "luid", "left_anti")
    per_hh = candidates.groupBy("luid").agg(F.count(F.lit(1)).cast("long").alias("campaigns"))
    target = profile.where(F.col("income") == F.lit(income)).select("luid", "gender", "age")
    return per_hh.join(target, "luid", "inner").select("luid", "campaigns", "gender", "age")


def segment_columns() -> Sequence[str]:
    return GROUP_COLUMNS
