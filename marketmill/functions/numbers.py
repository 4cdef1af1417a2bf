"""Currency, ratio and mean expressions. Rounding is to two decimals, half away from zero.

Amounts stay decimal until they are reported, so sums do not depend on row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
DEFAULT_USD_RATE = 0.20
_FLOAT_NOISE_PLACES = 11


def to_usd(amount_brl: Column, usd_rate: float) -> Column:
    """Convert BRL to USD at a fixed rate, rounded to the cent."""
    return F.round(amount_brl * F.lit(Decimal(str(usd_rate))), 2).cast(MONEY_TYPE)


def sum_money(amount: Column) -> Column:
    """Sum a report's double-typed amounts as decimals to avoid floating-point drift."""
    return F.sum(amount.cast(MONEY_TOTAL_TYPE)).cast("double")


def zero_if_null(value: Column) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def ratio(part: Column, total: Column) -> Column:
    """Return the unrounded `part / total`, or null if `total` is zero."""
    return F.try_divide(part.cast("double"), total.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, or null if `total` is zero."""
    return 100 * ratio(part, total)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or decimals using exact arithmetic, truncating towards zero."""
    return F.call_function("div", dividend, divisor)


def pro_rata(amount: Column, part: Column, total: Column) -> Column:
    """Return `amount * part / total` rounded to the cent. Both counts must be positive."""
    rounding_offset = F.when(amount < 0, -total).otherwise(total)
    cents = integer_divide(200 * amount * part + rounding_offset, 2 * total)
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY_TOTAL_TYPE)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return the percentage for integer or decimal inputs to two places; null if `total` is zero.

    Uses integer division in hundredths, so a value just below the midpoint is never rounded up.
    """
    rounding_offset = F.when((part < 0) == (total < 0), total).otherwise(-total)
    return F.when(
        total != 0, integer_divide(20_000 * part + rounding_offset, 2 * total) / 100
    )


def rounded_mean(value: Column) -> Column:
    """Return the mean of a double column, rounded to two decimals.

    Floating-point error is rounded off first; otherwise row order would decide how ties round.
    """
    return F.round(F.round(F.avg(value), _FLOAT_NOISE_PLACES), 2)
