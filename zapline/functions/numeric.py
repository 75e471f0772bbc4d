"""Number handling for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_leading_zeros(digits: Column) -> Column:
    """Decimal digits without leading zeros; a string of zeros becomes '0'."""
    return F.regexp_replace(digits, r"^0+(?=[0-9])", "")


def to_bigint(text: Column) -> Column:
    """Text as a bigint, NULL when it is not an integer that fits."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
