"""Mixing sources by temperature, with repetitions laid out as block permutations.

Each source is weighted by its share of the words raised to an exponent between 0 (all
sources alike) and 1 (as they are).  The exponent is found by bisection so that the mixture
meets an entropy target or a limit on repetitions, whichever binds first.  A source's weight
becomes a budget of words: whole passes over its documents and a part of one more, which
ends exactly where the budget does.  Everything is a Spark SQL expression, and a source is
never gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hhreach.sources.sinks import cut_lineage

#: Times that any document may be read.
MAX_REPEATS = 4.0
#: Entropy of the mixture, as a share of the entropy of equal weights.
TARGET_EVENNESS = 0.97
#: Words of a block, and blocks of a source at most; larger sources get larger blocks.
BLOCK_WORDS, MAX_BLOCKS = 100_000, 4096
#: Up to this many sources the table of budgets is sent to every task.
BROADCAST_SOURCES = 50_000
_STEPS, _WAYS = 5, 16


@dataclass(frozen=True)
class MixtureLimits:
    max_repeats: float = MAX_REPEATS
    evenness: float = TARGET_EVENNESS


def _key(*parts: Column | str) -> Column:
    """A reproducible pseudo-random number from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 1)


def find_exponent(sources: DataFrame, limits: MixtureLimits) -> float:
    """Smallest exponent whose mixture keeps both limits, for ``sources`` with ``log_share``.

    ``log_share`` is the log of a source's words over those of the largest source; sources
    without words have none and don't count.  Each step cuts the interval into parts and
    aggregates once for all of them.
    """
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        tried = [low + (high - low) * k / _WAYS for k in range(_WAYS + 1)]
        mass = F.exp(F.col("exponent") * F.col("log_share"))
        rows = (sources.withColumn("exponent", F.explode(F.array(*map(F.lit, tried))))
                       .groupBy("exponent")
                       .agg(F.sum(mass).alias("total"), F.sum(mass * F.col("exponent") * F.col("log_share")).alias("weighted"),
                            F.max(-(1 - F.col("exponent")) * F.col("log_share")).alias("log_repeats"), F.count("log_share").alias("n"))
                       .select("exponent", (F.log("total") - F.col("weighted") / F.col("total")
                                            <= F.log("n") * limits.evenness + 1e-9).alias("even"),
                               (F.exp("log_repeats") <= limits.max_repeats + 1e-9).alias("few")).collect())
        kept = {row["exponent"]: row["even"] and row["few"] for row in rows}
        first = next((k for k, x in enumerate(tried) if kept.get(x)), len(tried) - 1)
        if first == 0:
            return tried[0]
        low, high = tried[first - 1], tried[first]
    return high


def _budgets(documents: DataFrame, limits: MixtureLimits, seed: int) -> DataFrame:
    """For each source: weight, whole passes, and where the part of one more pass ends."""
    sizes = cut_lineage(documents.groupBy("source").agg(F.sum("n_words").alias("words")))
    largest = sizes.agg(F.max("words")).first()[0]
    shares = sizes.withColumn("log_share", F.when(F.col("words") > 0, F.log(F.col("words") / F.lit(float(largest or 1)))))
    exponent = find_exponent(shares, limits)
    total = shares.agg(F.sum(F.exp(F.lit(exponent) * F.col("log_share")))).first()[0] or 1.0
    # The largest source is read once, and one without words too, so every document is read at least once.
    repeats = F.coalesce(F.exp(-(1 - F.lit(exponent)) * F.col("log_share")), F.lit(1.0))
    plan = shares.select(F.col("source"), F.coalesce(F.exp(F.lit(exponent) * F.col("log_share")) / total, F.lit(0.0)).alias("weight"),
                         F.floor(repeats + 1e-9).cast("int").alias("passes"),
                         ((repeats - F.floor(repeats + 1e-9)) * F.col("words")).alias("left_words"),
                         F.least(F.lit(MAX_BLOCKS), F.ceil(F.col("words") / BLOCK_WORDS) + 1).cast("int").alias("blocks"))
    placed = (_with_sources(documents, plan).withColumn("block", _block(seed))
              .withColumn("order", _key(F.lit(seed), F.col("passes") + 1, "source", "block")))
    blocks = placed.groupBy("source", "block", "order").agg(F.sum("n_words").alias("words"), F.first("left_words").alias("left_words"))
    before = Window.partitionBy("source").orderBy("order", "block").rowsBetween(Window.unboundedPreceding, -1)
    ends = cut_lineage(blocks.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
                             .where("before <= left_words and left_words < before + words")
                             .select("source", F.col("order").alias("last_order"), (F.col("left_words") - F.col("before")).alias("rest")))
    upto = Window.partitionBy("source").orderBy("place")
    cuts = (_with_sources(placed, ends).where("order = last_order")
            .withColumn("place", _key(F.lit(seed), "doc_id"))
            .groupBy("source", "place", "rest").agg(F.sum("n_words").alias("words"))
            .withColumn("upto", F.sum("words").over(upto)).where("upto <= rest")
            .groupBy("source").agg(F.max("place").alias("last_place")))
    return cut_lineage(_with_sources(_with_sources(plan, ends.drop("rest"), "left"), cuts, "left"))


def _with_sources(documents: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of a table with a row for each source."""
    table = table.withColumnRenamed("source", "_source")
    if table.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    return documents.join(table, documents["source"].eqNullSafe(table["_source"]), how).drop("_source")


def _block(seed: int) -> Column:
    return F.pmod(_key(F.lit(seed + 1), "doc_id"), F.col("blocks")).cast("int")


def count_words(text: Column) -> Column:
    """Runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, limits: MixtureLimits = MixtureLimits(), seed: int = 6) -> DataFrame:
    """Plan how often and in which order ``documents`` (doc_id, text, source) are read.

    Adds to each row ``n_words``, the ``weight`` of its source in the mixture, ``copies``
    (times that it is read) and ``reads``: for each of them the ``pass`` and the ``block``
    key.  Sorting reads by pass and block gives the training order; each pass permutes the
    blocks anew.  Columns of these names are replaced.

    Every document is read at least once, so nothing is lost.  Rows without a source form one
    of their own; rows that repeat a doc_id are read alike; empty texts cost nothing.
    A source without any words has no weight, and its documents are read once.
    """
    names = ("n_words", "weight", "copies", "reads")
    documents = documents.drop(*names)
    # The row travels whole, so that its columns can't clash with those of the plan.
    documents = documents.select("doc_id", "source", count_words(F.col("text")).alias("n_words"), F.struct("*").alias("row"))
    budgets = _budgets(cut_lineage(documents.drop("row")), limits, seed)
    order = _key(F.lit(seed), F.col("passes") + 1, "source", "block")
    again = F.coalesce((order < F.col("last_order")) | (
        (order == F.col("last_order")) & (_key(F.lit(seed), "doc_id") <= F.col("last_place"))), F.lit(False))
    return (_with_sources(documents, budgets).withColumn("block", _block(seed))
            .withColumn("copies", F.col("passes") + again.cast("int"))
            .withColumn("reads", F.transform(F.sequence(F.lit(1), "copies"), lambda k: F.struct(
                k.alias("pass"), _key(F.lit(seed), k, "source", "block").alias("block"))))
            .select("row.*", *names))
