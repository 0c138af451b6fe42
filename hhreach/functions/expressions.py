"""Scalar column expressions: parsing, banding and window predicates.

These are plain ``Column`` builders, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hhreach.params import RunParams

# Household income labels of the demographic vendor and the band each one
# maps to.  Matching is exact; 'UNKOWN' is the vendor's own spelling.  Any
# other value, NULL included, becomes the string 'Null'.
INCOME_BANDS: dict[str, str] = {
    "UNKOWN": "Unknown",
    "1000-14999": "Low",
    "15000-24999": "Low",
    "25000-34999": "Low",
    "35000-49999": "Low",
    "50000-74999": "Medium",
    "75000-99999": "Medium",
    "100000-124999": "High",
    "125000-149999": "High",
    "150000-174999": "High",
    "175000-199999": "High",
    "200000-249999": "High",
    "250000+": "High",
}
INCOME_FALLBACK = "Null"

# Age bands as (label, lowest age, highest age); open ends are None.  An age
# that cannot be parsed becomes the string 'NULL'.
AGE_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("Under 18", None, 17),
    ("18- to 25-year-olds", 18, 25),
    ("26- to 40-year-olds", 26, 40),
    ("41- to 60-year-olds", 41, 60),
    ("61-year-olds and Up", 61, None),
)
AGE_FALLBACK = "NULL"

# Optional surrounding white space, an optional sign and decimal digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

NOT_A_HOUSEHOLD = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the value (text or integral) reads as a whole number."""
    return _col(c).cast("string").rlike(INTEGER_TEXT)


def parse_int(c: Column | str) -> Column:
    """Parse integer text to bigint; NULL for anything that is not integer text.

    Integral input columns pass through unchanged in value.  Out-of-range
    digits also give NULL.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long")).cast("long")


def income_band(c: Column | str) -> Column:
    """Band a vendor income label (exact match) into Unknown/Low/Medium/High/'Null'."""
    c = _col(c)
    expr = None
    for band in dict.fromkeys(INCOME_BANDS.values()):
        labels = [label for label, b in INCOME_BANDS.items() if b == band]
        cond = c.isin(labels)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(INCOME_FALLBACK))


def age_band(c: Column | str) -> Column:
    """Band an age (text or number) into the five age bands, or the string 'NULL'."""
    age = parse_int(c)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGE_FALLBACK))


def household_composition(adults: Column | str, children: Column | str) -> tuple[Column, Column]:
    """(household_size, number_children): adults + children and children, NULL if unparsed."""
    kids = parse_int(children)
    return (parse_int(adults) + kids).cast("long"), kids


def in_window(c: Column | str, params: RunParams) -> Column:
    """Date column inside the trailing window of ``params`` (both ends included).

    Both bounds are date literals, so the predicate reaches the Parquet scan.
    """
    return _col(c).between(F.lit(params.window_start), F.lit(params.as_of))


def window_bounds(params: RunParams) -> tuple[dt.date, dt.date]:
    return params.window_start, params.as_of


def real_luid(c: Column | str = "luid") -> Column:
    """Household id that names a household: not NULL and not the 'N/A' sentinel."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(NOT_A_HOUSEHOLD))


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    whole_days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def utc_midnight_micros(d: Column | str) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(_col(d)).cast("long") * F.lit(_MICROS_PER_DAY)
