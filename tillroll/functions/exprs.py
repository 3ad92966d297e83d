"""Column expressions shared by the jobs.

Money arrives as doubles that carry whole cents.  Summing doubles in a
distributed engine gives results that depend on the order of addition, so
sums of money are taken over integer cents (exact and fast: 64-bit sums) and
turned back into dollars only at the end.  A mean is the exact sum divided by
the row count.  Rounding to a number of decimals is done on exact integer
ratios, half away from zero, so ties such as 0.015 always go up in magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True when a double value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_missing(c: Column | str) -> Column:
    """True when a double value is NULL or NaN."""
    return ~is_present(c)


def cents(c: Column | str) -> Column:
    """Dollars (a double with cents) as an exact BIGINT number of cents."""
    return F.round(_col(c) * 100).cast("long")


def sum_cents(value: Column | str, where: Column | None = None) -> Column:
    """Exact sum of dollars in cents, as DECIMAL(38,0), over the rows that meet ``where``.

    Millions of cents and the rest are summed as BIGINT on their own, which is
    as fast as one sum and cannot overflow for any number of rows that fits.
    """
    c = cents(value) if where is None else F.when(where, cents(value))
    millions = _int_div(c, F.lit(10**6))
    return F.sum(millions).cast("decimal(30,0)") * 10**6 + F.sum(c - millions * 10**6)


def money_from_cents(cents_sum: Column) -> Column:
    """Exact cents back to dollars: the double nearest to the exact value."""
    return cents_sum.cast("double") / F.lit(100.0)


def mean_from_cents(cents_sum: Column, n: Column) -> Column:
    """Exact mean in dollars: sum of cents / (100 * rows); NULL for no rows."""
    return F.try_divide(cents_sum.cast("double"), n.cast("double") * F.lit(100.0))


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_half_away(num: Column, den: Column) -> Column:
    """num / den rounded to an integer, half away from zero, computed exactly.

    Both arguments are whole numbers of up to 38 digits.  NULL when den is 0 or NULL.
    """
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    a = F.abs(num)
    b = F.abs(den)
    q = _int_div(a * 2 + b, b * 2)
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    return F.when(den != 0, signed)


def safe_divide(a: Column, b: Column) -> Column:
    """a / b as a double, NULL when b is 0 or either side is NULL."""
    b = b.cast("double")
    return F.when(b != 0, a.cast("double") / b)


def holiday_label(flag: Column | str = "is_holiday") -> Column:
    """'Holiday' for true, 'Non-Holiday' for false, NULL for a NULL flag."""
    flag = _col(flag)
    return F.when(flag, F.lit("Holiday")).when(~flag, F.lit("Non-Holiday"))


def normalized_store_type(c: Column | str = "store_type") -> Column:
    """Store format code trimmed and upper-cased; empty text becomes NULL."""
    t = F.upper(F.btrim(_col(c), F.lit(" \t\n\v\f\r")))
    return F.when(t != "", t)
