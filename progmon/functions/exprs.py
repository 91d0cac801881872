"""Scalar building blocks, all built-in Spark expressions (they stay inside codegen).

Rounding follows the dashboard's arithmetic: of the two neighbouring values with the
requested number of decimals, the nearer one as computed in doubles wins, and an exact
tie goes to the even last digit (so 6.25 -> 6.2 while Spark's ``round`` gives 6.3).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rround(c, digits: int) -> Column:
    """Round to ``digits`` decimals: nearer neighbour in doubles, exact ties to even."""
    x = _col(c).cast("double")
    p = float(10 ** digits)
    a = F.abs(x)
    lo_units = F.floor(a * p)
    lo = lo_units / p
    hi = F.ceil(a * p) / p
    up = hi - a
    down = a - lo
    mag = (F.when(up < down, hi)
           .when((up == down) & (F.pmod(lo_units, F.lit(2)) == 1), hi)
           .otherwise(lo))
    # adding 0.0 turns a negative zero into zero
    return F.when(x < 0, -mag).otherwise(mag) + F.lit(0.0)


def r0(c) -> Column:
    return rround(c, 0)


def r1(c) -> Column:
    return rround(c, 1)


def r2(c) -> Column:
    return rround(c, 2)


def cap_at(c, limit: float) -> Column:
    """``min(c, limit)`` that keeps NULL (``least`` would turn NULL into the limit)."""
    x = _col(c)
    return F.when(x > limit, F.lit(float(limit))).otherwise(x.cast("double"))


def week_start(d) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def band_index(c, cuts) -> Column:
    """How many cuts the value exceeds strictly (right-closed bands); NULL stays NULL."""
    x = _col(c)
    total = None
    for cut in cuts:
        term = F.when(x > cut, 1).otherwise(0)
        total = term if total is None else total + term
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(total.cast("int"))


def tenths(c) -> Column:
    """A one-decimal rate as an exact integer number of tenths."""
    return F.round(_col(c) * 10).cast("long")


def exact_mean_tenths(c, condition: Column | None = None) -> Column:
    """Mean of one-decimal rates, summed as integer tenths and divided once.

    The result does not depend on partitioning (a double sum would), so rounding ties
    and comparisons against medians are repeatable. NULL over nothing.
    """
    x = _col(c)
    if condition is not None:
        x = F.when(condition, x)
    return F.try_divide(F.sum(tenths(x)).cast("double"), F.count(x) * F.lit(10.0))


def pct_of_known(flag, condition: Column | None = None) -> Column:
    """Aggregate: true / non-null * 100 of a boolean column; NULL when nothing is known."""
    f = _col(flag)
    if condition is not None:
        f = F.when(condition, f)
    return F.try_divide(F.count_if(f).cast("double"), F.count(f).cast("double")) * 100.0


def num_text(c, decimals: int = 1, grouping: bool = False, na: str = "n/a") -> Column:
    """Render a number without trailing zeros (70.0 -> '70', 70.5 -> '70.5').

    ``grouping`` adds comma thousands separators. NULL renders as ``na``.
    """
    pattern = ("#,##0" if grouping else "0") + ("." + "#" * decimals if decimals else "")
    x = _col(c)
    text = F.call_function("format_number", x.cast("double"), F.lit(pattern))
    return F.coalesce(text, F.lit(na))
