"""Exact half-up rounding and fixed-decimal text from integer numerators and denominators.

Display values are ratios of integers (seconds over a unit, a sum over a count, twice a
median over two), so they are rounded with integer arithmetic and written digit by digit.
Floating-point rounding would move exact halves, such as 15 s = 0.25 min, either way.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Integer floor division of longs: a - pmod(a, b) is an exact multiple of b."""
    a = a.cast("long")
    b = b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def round_half_up(numerator: Column, denominator: Column, decimals: int) -> Column:
    """round(numerator / denominator, decimals), halves upward, as a long scaled by 10^decimals."""
    scale = 10 ** decimals
    n = numerator.cast("long")
    d = denominator.cast("long")
    return floor_div(n * F.lit(2 * scale) + d, d * F.lit(2))


def decimal_text(scaled: Column, decimals: int) -> Column:
    """Text of a long scaled by 10^decimals with exactly `decimals` places, e.g. 150 -> '1.50'."""
    scale = 10 ** decimals
    sign = F.when(scaled < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(scaled)
    whole = floor_div(mag, F.lit(scale)).cast("string")
    if decimals == 0:
        return F.concat(sign, whole)
    frac = F.lpad(F.pmod(mag, F.lit(scale)).cast("string"), decimals, "0")
    return F.concat(sign, whole, F.lit("."), frac)


def scaled_value(scaled: Column, decimals: int) -> Column:
    """A long scaled by 10^decimals as a double."""
    return scaled.cast("double") / F.lit(float(10 ** decimals))
