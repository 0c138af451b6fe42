"""Credit by removal: how many purchases would be lost if a campaign had not run.

Each household walks from campaign to campaign in the order it saw them and ends as a buyer
or not.  All walks together form a Markov chain.  Spark reduces the walks to step counts
between campaigns; only that table, whose size depends on the number of campaigns and not on
households, is solved as one system of equations, in strips that tasks share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hhreach.sources.sinks import cut_lineage

#: Most numbers in one strip of the system of equations, 64 MB.
CELLS_AT_ONCE = 8_000_000


def path_steps(touches: DataFrame, credits: DataFrame) -> DataFrame:
    """Steps between campaigns, counted over the paths of all households.

    ``touches`` holds (luid, campaign_id, event_date), ``credits`` (luid, transaction_date,
    attributed_amount), both with real household ids.  A path is a household's distinct
    touches up to its first credit.  Returns, for each ``campaign_id`` and ``following``
    campaign (null at the end of a path, where ``bought`` tells how it ended): ``steps``, how
    many of them began a path (``starts``) or were their household's first step from the
    campaign (``households``), and the ``sales`` of the households that began with it.
    """
    buyers = credits.groupBy("luid").agg(F.min("transaction_date").alias("first_credit"),
                                         F.coalesce(F.sum("attributed_amount"), F.lit(0)).alias("amount"))
    path = (touches.select("luid", "event_date", "campaign_id").distinct().join(buyers, "luid", "left")
            .where(F.col("first_credit").isNull() | (F.col("event_date") <= F.col("first_credit"))))
    in_order = Window.partitionBy("luid").orderBy("event_date", "campaign_id")
    of_campaign = Window.partitionBy("luid", "campaign_id").orderBy("event_date")
    steps = path.select("campaign_id", "amount", F.lead("campaign_id").over(in_order).alias("following"),
                        F.row_number().over(in_order).alias("at"), F.row_number().over(of_campaign).alias("visit"),
                        F.col("first_credit").isNotNull().alias("buyer"))
    ended = F.col("following").isNull() & F.col("buyer")
    return steps.groupBy("campaign_id", "following", ended.alias("bought")).agg(
        F.count("*").alias("steps"), F.count_if(F.col("at") == 1).alias("starts"), F.count_if(F.col("visit") == 1).alias("households"),
        F.coalesce(F.sum(F.when(F.col("at") == 1, F.col("amount"))), F.lit(0)).cast("double").alias("sales"))


def _expected_visits(shares: DataFrame, bought: np.ndarray, starts: np.ndarray, cells: int) -> tuple[np.ndarray, ...]:
    """Per campaign: visits on a path from the start, visits on a path from itself, and chance to buy from it.

    ``shares`` holds (place, following, share), the chance of each step, for campaigns numbered
    from 0.  Visits between all campaigns are the inverse of one minus these chances.  It is
    found strip by strip of columns (Gauss-Jordan), so a task holds a few strips of at most
    ``cells`` numbers, not the whole.  No pivot search is needed, as no row leaves with more than 1.
    """
    n = len(bought)
    width = max(1, min(n, cells // n))
    count = -(-n // width)

    def build(key: tuple[int], part: pd.DataFrame) -> pd.DataFrame:
        first = key[0] * width
        strip = np.zeros((n, min(width, n - first)))
        np.add.at(strip, (part["place"].to_numpy(), part["following"].to_numpy() - first), -part["share"].to_numpy())
        return pd.DataFrame({"strip": [key[0]], "numbers": [strip.tobytes()]})

    def eliminate(at: int):
        def change(part: pd.DataFrame) -> pd.DataFrame:
            strip, pivot = (np.frombuffer(part[name].iloc[0]).reshape(n, -1) for name in ("numbers", "pivot"))
            rows = slice(at * width, at * width + pivot.shape[1])
            inverse = np.linalg.inv(pivot[rows])
            own = part["strip"].iloc[0] == at
            top = inverse if own else inverse @ strip[rows]
            changed = -pivot @ top if own else strip - pivot @ top
            changed[rows] = top
            return pd.DataFrame({"strip": part["strip"], "numbers": [changed.tobytes()]})
        return change

    def summary(key: tuple[int], part: pd.DataFrame) -> pd.DataFrame:
        strip, first = np.frombuffer(part["numbers"].iloc[0]).reshape(n, -1), key[0] * width
        return pd.DataFrame({"place": np.arange(first, first + strip.shape[1]), "reached": starts @ strip, "again": np.diag(strip[first:])})

    spark, schema = shares.sparkSession, "strip long, numbers binary"
    itself = spark.range(n).select(F.col("id").alias("place"), F.col("id").alias("following"), F.lit(-1.0).alias("share"))
    strips = (shares.union(itself).groupBy(F.floor(F.col("following") / width).alias("strip")).applyInPandas(build, schema)
              .union(spark.createDataFrame([(count, bytearray(bought.tobytes()))], schema)))
    strips = cut_lineage(strips.repartition("strip"))
    for at in range(count):
        pivot = strips.where(F.col("strip") == at).select(F.col("numbers").alias("pivot"))
        strips = cut_lineage(strips.crossJoin(F.broadcast(pivot)).groupBy("strip").applyInPandas(eliminate(at), schema))
    visits = strips.where(F.col("strip") < count).groupBy("strip").applyInPandas(summary, "place long, reached double, again double").toPandas().sort_values("place")
    return visits["reached"].to_numpy(), visits["again"].to_numpy(), np.frombuffer(strips.where(F.col("strip") == count).first()["numbers"])


def removal_credit(touches: DataFrame, credits: DataFrame, cells: int = CELLS_AT_ONCE) -> DataFrame:
    """Per campaign: households with it in their path, removal effect and credited sales.

    A path that passes a campaign first has to reach it, and buys from there with the
    campaign's own probability.  The product is what is lost without the campaign, so one
    inverse gives the effects of all campaigns.  Empty if no household with a path bought.
    """
    spark, schema = touches.sparkSession, "campaign_id string, path_hhs long, removal_effect double, credited_sales double"
    steps = cut_lineage(path_steps(touches, credits))
    totals = steps.groupBy("campaign_id").agg(
        F.sum("steps").alias("leaving"), F.sum("starts").alias("starts"), F.sum("households").alias("path_hhs"), F.sum("sales").alias("sales"),
        F.sum(F.when(F.col("bought"), F.col("steps")).otherwise(0)).alias("bought")).toPandas().sort_values("campaign_id", ignore_index=True)
    if not totals["bought"].any():
        return spark.createDataFrame([], schema)
    places = F.broadcast(spark.createDataFrame(totals[["campaign_id", "leaving"]].reset_index(names="place")))
    shares = (steps.join(places, "campaign_id").join(places.select(F.col("campaign_id").alias("following"), F.col("place").alias("next")), "following")
              .select("place", F.col("next").alias("following"), (F.col("steps") / F.col("leaving")).alias("share")))
    starts = (totals["starts"] / totals["starts"].sum()).to_numpy("float64")
    reached, again, buys = _expected_visits(shares, (totals["bought"] / totals["leaving"]).to_numpy("float64"), starts, cells)
    effect = np.clip(reached / again * buys / (starts @ buys), 0, 1)
    return spark.createDataFrame(pd.DataFrame({
        "campaign_id": totals["campaign_id"], "path_hhs": totals["path_hhs"], "removal_effect": effect,
        "credited_sales": totals["sales"].sum() * effect / effect.sum()}), schema)
