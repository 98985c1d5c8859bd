"""Shopper profile bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import DIGITS

# Age bands of the audience profile: whole years 10-59 fall in their decade
# band, every other whole number (under 10, 60 and over) shares "0s".
AGE_BANDS = ["10s", "20s", "30s", "40s", "50s"]


def age_band(age_text: Column) -> Column:
    """Band of an age given as digits only; null when not a plain number.

    Digit strings too long for a bigint are still whole numbers (band ``0s``).
    """
    digits = age_text.rlike(DIGITS)
    years = F.when(digits, age_text.try_cast("bigint"))
    return (F.when(~digits | age_text.isNull(), F.lit(None).cast("string"))
            .when(years.between(10, 59), F.concat((F.floor(years / 10) * 10).cast("string"), F.lit("s")))
            .otherwise(F.lit("0s")))


def sex_label(sex_text: Column) -> Column:
    """``'1'`` is a man, ``'0'`` a woman; any other spelling is unknown (null)."""
    return F.when(sex_text == "1", F.lit("man")).when(sex_text == "0", F.lit("woman"))
