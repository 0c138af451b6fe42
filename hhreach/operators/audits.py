"""Data-quality audits of the inputs and of the report logic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.functions.expressions import (
    INCOME_FALLBACK,
    NOT_A_HOUSEHOLD,
    income_band,
    is_integer_text,
    parse_int,
    real_luid,
    utc_date,
)
from hhreach.operators.households import FEMALE, MALE
from hhreach.operators.ranking import rank_descending


def persons_quality_report(persons: DataFrame) -> DataFrame:
    """Counts of unusable demographic values, one row per check."""
    row_checks = {
        "household_id_null": F.col("household_id").isNull(),
        "gender_other": ~F.coalesce(F.col("gender").isin(FEMALE, MALE), F.lit(False)),
        "age_unparsed": parse_int("age_raw").isNull(),
        "income_unbanded": income_band("income_range") == F.lit(INCOME_FALLBACK),
        "adults_unparsed": parse_int("adults_raw").isNull(),
        "children_unparsed": parse_int("children_raw").isNull(),
    }
    per_row = persons.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("person_id").alias("distinct_people"),
        *[F.count_if(cond).alias(name) for name, cond in row_checks.items()],
    )
    conflicts = (persons.where(F.col("household_id").isNotNull())
                 .groupBy("household_id")
                 .agg(F.count_distinct("income_range").alias("_incomes"))
                 .agg(F.count_if(F.col("_incomes") > 1)))
    both = per_row.withColumn("household_income_conflict", conflicts.scalar())
    checks = [*row_checks, "duplicate_person_rows", "household_income_conflict"]
    values = {name: F.col(name) for name in row_checks}
    values["duplicate_person_rows"] = F.col("total") - F.col("distinct_people")
    values["household_income_conflict"] = F.col("household_income_conflict")
    rows = F.array(*[F.struct(F.lit(n).alias("check"), values[n].cast("long").alias("bad"),
                              F.col("total").cast("long").alias("total")) for n in checks])
    return both.select(F.explode(rows).alias("r")).select("r.*")


QUARANTINE_REASONS = (
    "luid_missing",
    "ref_missing",
    "ref_not_integer",
    "amount_missing",
    "strategy_missing",
    "date_missing",
)


def quarantine_reason(transactions: DataFrame):
    """First failing check of a transaction row, NULL when the row is loadable."""
    checks = {
        "luid_missing": ~real_luid("luid"),
        "ref_missing": F.col("subcampaign_ref").isNull(),
        "ref_not_integer": ~is_integer_text("subcampaign_ref"),
        "amount_missing": F.col("attributed_amount").isNull(),
        "strategy_missing": F.col("attribution_strategy").isNull(),
        "date_missing": F.col("transaction_date").isNull(),
    }
    expr = None
    for reason in QUARANTINE_REASONS:
        cond = checks[reason]
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def classify_transactions(transactions: DataFrame) -> DataFrame:
    """Every transaction row with ``quarantine_reason`` (NULL for accepted rows)."""
    return transactions.withColumn("quarantine_reason", quarantine_reason(transactions))


def quarantine_summary(classified: DataFrame) -> DataFrame:
    """Rows and amount per (status, reason) of classified transactions."""
    status = F.when(F.col("quarantine_reason").isNull(), F.lit("accepted")).otherwise(
        F.lit("quarantined"))
    return (classified.groupBy(status.alias("status"), F.col("quarantine_reason").alias("reason"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.sum("attributed_amount").cast("decimal(28,2)").alias("amount")))


def duplicate_rows_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """total, distinct and repeated rows of each table; NULLs compare equal."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(per_row.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                 (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unprofiled_households(transactions: DataFrame, feeds: Sequence[DataFrame],
                          profile: DataFrame) -> DataFrame:
    """Non-NULL luids of sales or impressions that match no profile, with their row counts."""
    tx = (transactions.where(F.col("luid").isNotNull()).groupBy("luid")
          .agg(F.count(F.lit(1)).alias("transaction_rows")))
    imp_rows = None
    for feed in feeds:
        part = feed.where(F.col("luid").isNotNull()).select("luid")
        imp_rows = part if imp_rows is None else imp_rows.unionByName(part)
    imp = imp_rows.groupBy("luid").agg(F.count(F.lit(1)).alias("impression_rows"))
    both = tx.join(imp, "luid", "full_outer")
    return (both.join(profile.select("luid"), "luid", "left_anti")
            .select("luid",
                    F.coalesce(F.col("transaction_rows"), F.lit(0)).cast("long").alias("transaction_rows"),
                    F.coalesce(F.col("impression_rows"), F.lit(0)).cast("long").alias("impression_rows")))


LAG_BUCKETS = (("0-1", 1), ("2-7", 7), ("8-30", 30))
LAG_LAST_BUCKET = "31+"
NO_DATE = "no_date"


def late_arrival_monitor(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and worst lag per (table, lag bucket); ``tables`` maps name -> (df, date column)."""
    parts = []
    for name, (df, date_col) in tables.items():
        lag = F.datediff(utc_date("loaded_at"), F.col(date_col))
        bucket = F.when(F.col(date_col).isNull(), F.lit(NO_DATE))
        for label, upper in LAG_BUCKETS:
            bucket = bucket.when(lag <= upper, F.lit(label))
        bucket = bucket.otherwise(F.lit(LAG_LAST_BUCKET))
        rows = (df.where(F.col(date_col).isNull() | F.col("loaded_at").isNotNull())
                .select(bucket.alias("bucket"),
                        F.when(F.col(date_col).isNotNull(), lag).alias("lag")))
        parts.append(rows.groupBy("bucket").agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.max("lag").cast("long").alias("max_lag_days"))
            .select(F.lit(name).alias("table_name"), "bucket", "rows", "max_lag_days"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_transactions(transactions: DataFrame, cmap: DataFrame, qualifies) -> DataFrame:
    """Qualifying credits whose reference matches no current sub-campaign, per reference."""
    credits = transactions.where(qualifies).select(
        parse_int("subcampaign_ref").alias("subcampaign_number"),
        "attributed_amount")
    known = cmap.select("subcampaign_number").where(F.col("subcampaign_number").isNotNull())
    orphans = credits.join(known, "subcampaign_number", "left_anti")
    return orphans.groupBy("subcampaign_number").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("attributed_amount").cast("decimal(28,2)").alias("amount"))


def negative_amount_audit(credits: DataFrame) -> DataFrame:
    """Credits, returns and net amount per campaign over matched credit rows."""
    amount = F.col("attributed_amount")
    return credits.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("long").alias("credits"),
        F.count_if(amount < 0).cast("long").alias("negative_credits"),
        F.sum(F.when(amount < 0, amount)).cast("decimal(28,2)").alias("negative_amount"),
        F.sum(amount).cast("decimal(28,2)").alias("net_amount"))


def sales_outlier_households(sales: DataFrame, quantile_per_mille: int = 999) -> DataFrame:
    """Households whose total lies above the exact quantile of all household totals.

    q is the smallest total such that at least ``quantile_per_mille``/1000 of
    households total at most q.  A household is above q exactly when the
    households with a total at least its own number no more than N - ceil(pN).
    """
    totals = (sales.where(real_luid("luid")).groupBy("luid")
              .agg(F.sum("attributed_amount").alias("total"))
              .where(F.col("total").isNotNull()))
    n = totals.select(F.count(F.lit(1))).scalar()
    at_or_below = (n * quantile_per_mille + 999) / 1000
    room = n - F.floor(at_or_below)
    ranked = rank_descending(totals, ["total"], rank_col="rank", ties_col="_ties")
    at_least = F.col("rank") - 1 + F.col("_ties")
    return (ranked.where(at_least <= room)
            .select("luid", F.col("total").cast("decimal(28,2)").alias("total"), "rank"))


__all__ = [
    "NOT_A_HOUSEHOLD",
    "classify_transactions",
    "duplicate_rows_audit",
    "late_arrival_monitor",
    "negative_amount_audit",
    "orphan_transactions",
    "persons_quality_report",
    "quarantine_summary",
    "sales_outlier_households",
    "unprofiled_households",
]
