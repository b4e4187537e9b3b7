"""Rounding and row-wise statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from troutline.functions.text import col_


# Computed doubles are first snapped to this many decimals, so a value that is
# a tie in decimal (a mean of 7.1 and 7.2 is 7.15) rounds as a tie even when
# binary arithmetic left it at 7.1499999999.
SNAP_DIGITS = 9


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round ties to even (banker's rounding), as base R's ``round`` does."""
    return F.bround(F.round(col_(c), SNAP_DIGITS), digits)


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    """Round halves away from zero."""
    return F.round(F.round(col_(c), SNAP_DIGITS), digits)


def round_to_multiple(c: str | Column, multiple: float) -> Column:
    """Nearest multiple of ``multiple``, ties to the even multiple."""
    return round_half_even(col_(c) / F.lit(multiple), 0) * F.lit(multiple)


def row_mean(cols: list[str]) -> Column:
    """Mean of the non-null values among ``cols`` of one row; null if all are null."""
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in cols])
    count = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols])
    return F.when(count > 0, total / count)


def format_thousands(x: str | Column, scale: float = 1.0, digits: int = 0) -> Column:
    """``x * scale`` as text with thousands separators and ``digits`` decimals,
    as report text quotes rates (for example a rate in $1000s as dollars)."""
    return F.format_number(col_(x) * F.lit(scale), digits)
