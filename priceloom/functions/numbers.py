"""Lenient number parsing and rounding rules for published metrics."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_number,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    replace,
    try_divide,
)

from priceloom.functions.text import SPACE

# Stricter than a cast, which would also accept "2f", "0x1p3", "NaN" and "inf".
_NUMBER = rf"\A{SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){SPACE}*+\z"


def parse_number(text: Column) -> Column:
    """Parse decimal text as a finite double, or return null if invalid."""
    # Reference the input only once, so the optimizer cannot multiply the work when it inlines
    # this expression into a filter. Modulo infinity keeps finite values and maps others to NaN.
    number = get(regexp_extract_all(text, lit(_NUMBER), 1), 0).cast("double")
    return nanvl(number % math.inf, lit(None))


def parse_count(text: Column) -> Column:
    """Parse text as an integer, truncating toward zero and defaulting to 0 if invalid."""
    return coalesce(parse_number(text).try_cast("bigint"), lit(0))


def round_scaled(expression: str, decimals: int) -> Column:
    """Round a column or SQL expression as NumPy does: scale, round half to even, then unscale.

    Spark's ``round`` and ``bround`` use the decimal representation instead, and give different
    results on half-cent values, which are common in median prices.
    """
    return expr(f"rint(({expression}) * 1e{decimals}) / 1e{decimals}")


def round_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value, with exact ties to even, as Python's ``round`` does."""
    return replace(format_number(value, decimals), lit(",")).cast("double")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100
