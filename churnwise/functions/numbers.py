"""Numeric parsing and cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. Thousands separators, NaN, Infinity, words
# and a second point do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, line breaks and tabs included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_decimal(col: Column) -> Column:
    """Text holding a plain decimal number -> double; anything else -> NULL."""
    text = strip_space(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def nan_to_null(col: Column) -> Column:
    """Floating NaN becomes NULL so that comparisons treat it as missing."""
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def false_if_null(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))
