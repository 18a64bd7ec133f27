"""Ratio arithmetic with the two division policies of the published outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _double(x: Column) -> Column:
    return x.cast("double")


def null_on_zero_divide(numerator: Column, denominator: Column) -> Column:
    """Summary-table division: a zero denominator gives null (and so does 0/0)."""
    return F.try_divide(_double(numerator), _double(denominator))


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """IEEE double division in an ANSI session.

    x/0 is an infinity signed by both operands (so -0.0 in the denominator
    flips it), 0/0 and inf/inf give NaN, which becomes null.
    """
    n, d = _double(numerator), _double(denominator)
    quotient = F.when(d == 0, n * F.pow(d, F.lit(-1.0))).otherwise(n / d)
    return F.nanvl(quotient, F.lit(None).cast("double"))


def round_ratio(x: Column, digits: int = 2) -> Column:
    """Round half to even on the binary value: rint(x * 10^d) / 10^d.

    3.625 gives 3.62 and 23/40 gives 0.57. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def null_if_negative(x: Column) -> Column:
    return F.when(x >= 0, x)


def summary_ratio(numerator: Column, denominator: Column) -> Column:
    """Rounded ratio of the summary tables; zero denominators give null."""
    return round_ratio(null_on_zero_divide(numerator, denominator))


def summary_factor(numerator: Column, denominator: Column) -> Column:
    """Rounded growth factor; rounding comes first, then negatives become null."""
    return null_if_negative(summary_ratio(numerator, denominator))
