"""Strict number parsing for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal in plain or exponent notation, with optional surrounding spaces.
PLAIN_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_finite(text: Column) -> Column:
    """The number written in ``text``, or NULL when it is not a plain or exponent decimal or not finite."""
    value = F.when(F.regexp_like(text, F.lit(PLAIN_NUMBER)), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
