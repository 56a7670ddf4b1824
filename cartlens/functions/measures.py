"""Aggregate measures of the behaviour reports, defined once and reused.

Each function returns an aggregate ``Column`` over cleaned log rows. Ratios are
taken over aggregated totals, never averaged, and rounded half-up with exact
integer arithmetic, so results do not depend on floating-point representation.
Money is summed as exact decimals and converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.numbers import large_money, money
from cartlens.schema import BUY, PV

def is_pv() -> Column:
    return F.col("behavior") == PV


def is_buy() -> Column:
    return F.col("behavior") == BUY


def amount() -> Column:
    """Exact paid amount of a row: price times units on a buy, 0 otherwise.

    NULL on a buy whose price or quantity is missing or whose price is NaN.
    """
    return F.when(is_buy(), money(F.col("price")) * F.col("quantity")).otherwise(
        F.lit(0).cast("decimal(1,0)")
    )


def large_amount() -> Column:
    """Paid amounts of prices too large for exact decimals, which amount() counts as 0."""
    return F.when(is_buy(), large_money(F.col("price")) * F.col("quantity"))


def events() -> Column:
    return F.count(F.lit(1))


def pv() -> Column:
    return F.count_if(is_pv())


def orders() -> Column:
    """Purchase rows; with no order id, each buy row is one order."""
    return F.count_if(is_buy())


def uv() -> Column:
    """Exact distinct shoppers over rows of every behaviour."""
    return F.count_distinct("user_id")


def sales_volume() -> Column:
    """Units on buy rows; other rows add 0; NULL only when no row adds a value."""
    return F.sum(F.when(is_buy(), F.col("quantity")).otherwise(F.lit(0)))


def units() -> Column:
    """Plain sum of quantity (for purchase-only groups); NULL when all are NULL."""
    return F.sum("quantity")


def gmv_exact() -> Column:
    """Exact decimal sum of paid amounts, NULLs skipped."""
    return F.sum(amount())


def to_money(total: Column, large: Column) -> Column:
    """Round an exact money total half-up to cents and return it as double, with the total
    of large amounts, if there are any."""
    return F.round(total, 2).cast("double") + F.coalesce(large, F.lit(0.0))


def gmv() -> Column:
    """Merchandise value: exact sum of paid amounts, rounded half-up to 2 places."""
    return to_money(gmv_exact(), F.sum(large_amount()))


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half-up (ties away from zero) to ``places`` decimals.

    Integer division on exact decimals keeps the rounding exact for any count;
    NULL when num or den is NULL or den is not positive.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * (2 * scale) + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / scale)
