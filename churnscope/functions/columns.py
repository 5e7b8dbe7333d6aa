"""Rounding, safe division, bands and the churn label as Spark Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope import presets


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, ties to even on the scaled value.

    ``rint(x * 10^d) / 10^d`` is what array libraries do; Spark's own ``round``
    rounds ties away from zero and ``bround`` works on the shortest decimal
    text, so neither gives the same last digit on halves.
    """
    scale = float(10 ** digits)
    x = _col(c).cast("double")
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_like_python(c, digits: int = 1) -> Column:
    """Round a double to ``digits`` places on its exact binary value, ties to even.

    This is plain-float rounding as scripting languages do it (61.25 -> 61.2,
    but 0.15, stored as 0.1499.., -> 0.1).  Java's DecimalFormat rounds the
    exact binary value half-even, so formatting with a fixed pattern and
    parsing back gives exactly that.  Used for the scorecards, whose values
    land on such ties.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    x = _col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.call_function("format_number", x, F.lit(pattern)).cast("double"))


def pct(c, digits: int = 2) -> Column:
    """``round_half_even(100 * c)``."""
    return round_half_even(F.lit(100.0) * _col(c), digits)


def safe_div(num, den) -> Column:
    """Division that yields NULL for a zero or NULL denominator instead of failing."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def churn_flag(churn_col: str = "Churn") -> Column:
    """The 0/1 churn label: 1 where Churn is exactly 'Yes', else 0 (null included)."""
    return F.col(churn_col).eqNullSafe(F.lit("Yes")).cast("int")


def tenure_fraction(tenure_col: str = "tenure") -> Column:
    """min(tenure / 72, 1); NULL when tenure is NULL (``least`` would skip it)."""
    t = F.col(tenure_col).cast("double")
    return F.when(t.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(t / F.lit(float(presets.MAX_TENURE_MONTHS)), F.lit(1.0))
    )


def bands(value, spec) -> Column:
    """Label ``value`` by inclusive upper bounds.

    ``spec`` is a list of ``(upper, label)``; the first band whose upper bound is
    at least the value wins and a final ``(None, label)`` takes the rest.  A NULL
    value gets a NULL label.
    """
    v = _col(value)
    expr = None
    for upper, label in spec:
        cond = F.lit(True) if upper is None else (v <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr)
