"""Household demographics: one representative person per household.

The representative is the oldest member of the household's majority
gender, or the oldest member overall when female and male counts are
equal.  Only the exact values 'FEMALE' and 'MALE' count as genders.  Ages
are compared as supplied (text compares as text, so '9' beats '85') unless
numeric ordering is requested; missing ages lose.  Remaining ties go to a
member of the majority gender, then to the smallest person_id.

The whole choice is one grouped aggregation keyed by household: the gender
counts and the best candidate among females, among males and among everyone
else are found in the same pass, and the winner is picked afterwards.  This needs a single shuffle, and partial
aggregation collapses a household on the map side, so one very large
household cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hhreach.functions.expressions import age_band, household_composition, income_band, parse_int
from hhreach.schemas import PROFILE_COLUMNS

FEMALE = "FEMALE"
MALE = "MALE"

_PERSON_FIELDS = (
    "person_id",
    "gender",
    "age_raw",
    "income_range",
    "education",
    "state_code",
    "marital_status",
    "adults_raw",
    "children_raw",
)


def household_gender_counts(persons: DataFrame) -> DataFrame:
    """female_count, male_count and members per household_id (NULL id is one group)."""
    return persons.groupBy("household_id").agg(
        F.count_if(F.col("gender") == FEMALE).cast("long").alias("female_count"),
        F.count_if(F.col("gender") == MALE).cast("long").alias("male_count"),
        F.count(F.lit(1)).cast("long").alias("members"),
    )


def person_demographic_bands(persons: DataFrame) -> DataFrame:
    """Income band, age band and parsed composition of every person row."""
    size, kids = household_composition("adults_raw", "children_raw")
    return persons.select(
        "person_id",
        "household_id",
        income_band("income_range").alias("income"),
        age_band("age_raw").alias("age"),
        size.alias("household_size"),
        kids.alias("number_children"),
    )


def _candidate(age: Column) -> Column:
    """Sort struct of a member: larger wins; a missing age sorts lowest."""
    return F.struct(
        age.alias("age"),
        (F.lit(0) - F.col("person_id")).alias("neg_person_id"),
        F.struct(*[F.col(c) for c in _PERSON_FIELDS]).alias("person"),
    )


def household_representatives(persons: DataFrame, age_order: str = "raw") -> DataFrame:
    """One row per non-NULL household: ``luid`` and the chosen ``person`` struct.

    ``age_order='raw'`` compares ages as supplied; ``'numeric'`` parses them
    as integers first (unparseable ages count as missing).
    """
    if age_order not in ("raw", "numeric"):
        raise ValueError("age_order must be 'raw' or 'numeric'")
    age = F.col("age_raw") if age_order == "raw" else parse_int("age_raw")
    gender = F.col("gender")
    members = persons.where(F.col("household_id").isNotNull())
    # Grouping by the text id equals grouping by the numeric id, and leaves
    # the profile hash-partitioned on the join key of both reports.
    other = ~F.coalesce(gender.isin(FEMALE, MALE), F.lit(False))
    candidate = _candidate(age)
    grouped = members.groupBy(F.col("household_id").cast("string").alias("luid")).agg(
        F.count_if(gender == FEMALE).alias("f"),
        F.count_if(gender == MALE).alias("m"),
        F.max(F.when(gender == FEMALE, candidate)).alias("best_f"),
        F.max(F.when(gender == MALE, candidate)).alias("best_m"),
        F.max(F.when(other, candidate)).alias("best_other"),
    )
    # Each member feeds exactly one candidate, so each row builds one struct.
    chosen = (F.when(F.col("f") > F.col("m"), F.col("best_f"))
               .when(F.col("m") > F.col("f"), F.col("best_m"))
               .otherwise(F.greatest("best_f", "best_m", "best_other")))
    return grouped.select("luid", chosen.getField("person").alias("person"))


def household_representative(persons: DataFrame, age_order: str = "raw") -> DataFrame:
    """household_id, person_id, gender and age_raw of each household's representative."""
    reps = household_representatives(persons, age_order)
    return reps.select(
        F.col("luid").cast("long").alias("household_id"),
        F.col("person.person_id").alias("person_id"),
        F.col("person.gender").alias("gender"),
        F.col("person.age_raw").alias("age_raw"),
    )


def household_profile(persons: DataFrame, age_order: str = "raw") -> DataFrame:
    """One demographic profile per household: luid, ranked and the eight segment columns.

    Every segment column comes from the representative's own row.
    """
    reps = household_representatives(persons, age_order)
    p = "person."
    size, kids = household_composition(F.col(p + "adults_raw"), F.col(p + "children_raw"))
    return reps.select(
        "luid",
        F.lit(1).cast("long").alias("ranked"),
        F.col(p + "gender").alias("gender"),
        income_band(F.col(p + "income_range")).alias("income"),
        F.col(p + "education").alias("education"),
        F.col(p + "state_code").alias("state_code"),
        age_band(F.col(p + "age_raw")).alias("age"),
        F.col(p + "marital_status").alias("marital_status"),
        size.alias("household_size"),
        kids.alias("number_children"),
    ).select(*PROFILE_COLUMNS)


def household_composition_distribution(profile: DataFrame) -> DataFrame:
    """Profiles per (household_size, number_children) and their share of all profiles."""
    total = profile.select(F.count(F.lit(1))).scalar()
    counts = profile.groupBy("household_size", "number_children").agg(
        F.count(F.lit(1)).alias("households"))
    return counts.select(
        "household_size",
        "number_children",
        "households",
        (F.col("households") / total).cast("double").alias("share"),
    )
