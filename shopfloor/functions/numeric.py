"""Exact ratio and rounding helpers.

Ratios of integer sums are rounded half up exactly: the quotient comes from
integral division of decimals, so no binary floating point enters before the
final value. Doubles are rounded with Spark's ``round`` (half up on the
decimal representation).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def ratio_half_up(
    num, den, scale: int, factor: int = 1, default: float | None = 0.0, positive_only: bool = True
) -> Column:
    """``round(num / den * factor, scale)`` half up (away from zero), exactly.

    ``num`` and ``den`` are integral. When ``den`` is not positive (or, with
    ``positive_only=False``, when it is zero) or null, the result is
    ``default``. Computed as
    ``sign * ((2*|num|*factor*10^scale + |den|) div (2*|den|)) / 10^scale``.
    """
    n = _c(num).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    mult = F.lit(factor * 10**scale).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    q = F.call_function("div", two * F.abs(n) * mult + F.abs(d), two * F.abs(d))
    value = (F.signum(n) * F.signum(d) * q / F.lit(float(10**scale))).cast("double")
    fallback = F.lit(default).cast("double")
    ok = (d > 0) if positive_only else (d != 0)
    return F.when(ok, value).otherwise(fallback)


def half_up(col, scale: int) -> Column:
    """Round a double or decimal half up to ``scale`` places, as double."""
    return F.round(_c(col), scale).cast("double")


def safe_ratio(num, den, default: float = 0.0) -> Column:
    """``num / den`` as double, ``default`` when ``den`` is not positive."""
    n, d = _c(num), _c(den)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(default).cast("double"))
