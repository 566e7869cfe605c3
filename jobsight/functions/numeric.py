"""Numeric coercion, rounding and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number written as text, with optional sign and surrounding spaces.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.when(~F.isnan(c), c)


def to_double(c: Column, data_type: T.DataType) -> Column:
    """A numeric column as double, NaN and non-numbers as null."""
    if isinstance(data_type, T.StringType):
        return F.when(c.rlike(PLAIN_NUMBER), F.trim(c).try_cast("double"))
    return nan_to_null(c.cast("double"))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Scale, round half to even, unscale: the rounding of pandas' ``round``."""
    scale = float(10**digits)
    return F.rint(c * scale) / scale


def money_label(c: Column) -> Column:
    """'$' and the value with two decimals (halves to even) and thousands separators."""
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(round_half_even(c), 2)))


def count_label(c: Column) -> Column:
    """An integer count with thousands separators."""
    return F.when(c.isNotNull(), F.format_number(c.cast("double"), 0))


def percent_label(share: Column, digits: int = 1) -> Column:
    """A 0-1 share as a percentage label, e.g. 0.4375 -> '43.8%' (halves to even)."""
    pct = round_half_even(share * 100.0, digits)
    return F.when(share.isNotNull(), F.concat(F.format_number(pct, digits), F.lit("%")))
