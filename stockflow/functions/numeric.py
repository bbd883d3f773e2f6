"""Rounding and ratio helpers that give the same answer on every engine.

Three roundings appear in stock reports:

- Ledger units and money are rounded half to even on doubles, in the scaled
  form ``rint(x * 10^d) / 10^d``.
- Report totals of two-decimal columns are summed as decimals, so they are
  exact.
- Percentages are rounded half away from zero. They are computed from whole
  numbers (counts, or sums in hundredths) by integer arithmetic, so no
  floating-point residue can move a value across a rounding tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as a double."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def _whole(c: Column) -> Column:
    """A whole number wide enough for any total in hundredths times 100."""
    return c.cast("decimal(28,0)")


def ratio_half_up(num: Column, den: Column, digits: int = 1) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals.

    Both inputs are whole numbers. The result is a double, or NULL when
    ``den`` is 0 or NULL.
    """
    m = 10**digits
    n, d = _whole(num), _whole(den)
    twice = F.nullif(F.abs(d) * F.lit(2).cast("decimal(1,0)"), F.lit(0).cast("decimal(1,0)"))
    q = F.call_function("div", F.abs(n) * F.lit(2 * m).cast("decimal(5,0)") + F.abs(d), twice)
    return F.signum(n) * F.signum(d) * q.cast("double") / F.lit(float(m))


def hundredths(c: Column) -> Column:
    """A two-decimal decimal value as a whole number of hundredths."""
    return _whole(c * F.lit(100))


def pct_half_up(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` for whole-number inputs, rounded half up."""
    return ratio_half_up(part.cast("decimal(24,0)") * F.lit(100), whole, digits)


def pct_of_decimal_sums(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` where ``part`` is a two-decimal decimal sum and
    ``whole`` a whole number, rounded half away from zero.

    ``100 * (n / 100) / d`` is ``n / d`` with ``n`` in hundredths.
    """
    return ratio_half_up(hundredths(part), whole, digits)


def share_of_decimal_sums(part: Column, whole: Column, digits: int = 0) -> Column:
    """``100 * part / whole`` where both are two-decimal decimal sums."""
    return ratio_half_up(hundredths(part) * F.lit(100), hundredths(whole), digits)


def round_whole_half_up(c: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero, as double."""
    return F.round(c, 0).cast("double")
