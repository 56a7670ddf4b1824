"""Typed parsing of number text, as a fixed-schema CSV reader would do it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.schema import MONEY_LIMIT, MONEY_TYPE

# Plain decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding spaces allowed.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Integer text: optional sign and digits, no spaces.
INTEGER_TEXT = r"^[+-]?\d+$"
# Not-a-number as the CSV reader writes it.
NAN_TEXT = r"^\s*NaN\s*$"


def parse_price(text: Column, allow_nan: bool = True) -> Column:
    """Double from plain decimal text; NaN text gives NaN when allowed; else NULL."""
    value = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    if allow_nan:
        value = F.when(text.rlike(NAN_TEXT), F.lit(float("nan"))).otherwise(value)
    return value


def parse_quantity(text: Column) -> Column:
    """Int from integer text within int range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def _is_large(price: Column) -> Column:
    return ~F.isnan(price) & (F.abs(price) >= MONEY_LIMIT)


def money(price: Column) -> Column:
    """Exact decimal of a double price; NaN and infinities give NULL. A price from
    MONEY_LIMIT on counts as 0 here: large_money() has it."""
    infinite = F.abs(price) == F.lit(float("inf"))
    fits = F.when(_is_large(price), F.lit(0.0)).otherwise(price)
    return F.when(~F.isnan(price) & ~infinite, fits.cast(MONEY_TYPE))


def large_money(price: Column) -> Column:
    """Finite prices from MONEY_LIMIT on, which no exact decimal type could sum; else NULL."""
    return F.when(_is_large(price) & (F.abs(price) < F.lit(float("inf"))), price)
