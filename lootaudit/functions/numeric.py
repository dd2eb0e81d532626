"""Exact rounding of ratios, half away from zero.

Reports round percentages and means half away from zero.  Dividing in
floating point first gets ties wrong (23 of 80 is 28.75, which a double
stores as 28.749999...), and decimal division rounds once at its own scale
before the report rounds again.  These helpers stay in integer arithmetic:
for ``a >= 0`` and ``b > 0``, ``a/b`` rounded to an integer is
``(2a + b) div 2b``.  Everything is a built-in Spark expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(x: Column, y: Column) -> Column:
    """Exact floor division of non-negative integers held as decimals."""
    return ((x - x % y) / y).cast(_WIDE)


def exact_round_int(num, den, scale: int = 1) -> Column:
    """``round(scale * num / den)`` half away from zero, as a bigint.

    ``num`` and ``den`` are integral (or scale-0 decimal) columns.  NULL when
    either is NULL or ``den`` is 0.
    """
    n = _as_col(num).cast(_WIDE) * F.lit(scale).cast(_WIDE)
    d = _as_col(den).cast(_WIDE)
    q = _int_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (q * sign).cast("bigint"))


def exact_ratio(num, den, digits: int = 1, scale: int = 1) -> Column:
    """``round(scale * num / den, digits)`` half away from zero, as a double.

    For example ``exact_ratio(refunded, payments, 1, 100)`` is a percentage
    with one decimal.  NULL when either input is NULL or ``den`` is 0.
    """
    units = exact_round_int(num, den, scale * 10**digits)
    return units.cast("double") / F.lit(float(10**digits))


def rounded_sqrt_var(n, s1, s2, digits: int = 4) -> Column:
    """Sample standard deviation from exact moments, rounded to ``digits``.

    ``n`` is the count, ``s1`` the sum and ``s2`` the sum of squares of
    integral values.  ``n*s2 - s1^2`` is computed exactly, so the result does
    not depend on the order in which partitions were combined.  NULL for
    fewer than two values.
    """
    n = _as_col(n).cast(_WIDE)
    num = n * _as_col(s2).cast(_WIDE) - _as_col(s1).cast(_WIDE) * _as_col(s1).cast(_WIDE)
    var = num.cast("double") / (n * (n - 1)).cast("double")
    return F.when(n >= 2, F.round(F.sqrt(F.greatest(var, F.lit(0.0))), digits))


def ratio_sql(num: str, den: str, digits: int = 1, scale: int = 1) -> str:
    """The same rounding as :func:`exact_ratio`, as DuckDB SQL text.

    Used by the SQL statements that state what a report returns, so that
    both sides round ties identically.
    """
    a = f"CAST({num} AS HUGEINT)"
    b = f"CAST({den} AS HUGEINT)"
    s = scale * 10**digits
    return (
        f"(CASE WHEN {b} = 0 THEN NULL ELSE "
        f"CAST(sign({a}) * sign({b}) * ((2 * abs({a}) * {s} + abs({b})) // (2 * abs({b}))) AS DOUBLE)"
        f" / {float(10**digits)} END)"
    )
