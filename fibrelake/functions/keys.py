"""Calendar and surrogate-key expressions of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN = -2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_of_month(month: Column | str) -> Column:
    """Month divided by 3, rounded up (bigint). Months are not validated."""
    return F.ceil(_col(month) / F.lit(3))


def semester_of_month(month: Column | str) -> Column:
    """Month divided by 6, rounded up (bigint)."""
    return F.ceil(_col(month) / F.lit(6))


def period_key(year: Column | str, month: Column | str) -> Column:
    """The ``YYYYMM`` key as an int.

    The decimal text of the year followed by the month left-padded with
    ``0`` to two characters (cut to two when longer), read as an int; NULL
    when either part is NULL or the text is not a 32-bit integer.
    """
    text = F.concat(_col(year).cast("string"), F.lpad(_col(month).cast("string"), 2, "0"))
    return text.try_cast("int")


def period_number(year: Column | str, month: Column | str) -> Column:
    """``year * 100 + month`` for months already known to lie in 1..12."""
    return _col(year) * F.lit(100) + _col(month)


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * F.lit(12) + _col(month) - F.lit(1)


def surrogate_key(*cols: Column | str) -> Column:
    """Absolute 32-bit Murmur3 hash of the columns (NULLs skipped).

    The hash is Spark's ``hash`` (seed 42, chained over the values). Its
    absolute value is taken, except that the minimum int is passed through
    unchanged, as a non-ANSI ``abs`` would.
    """
    return abs_keep_min(F.hash(*[_col(c) for c in cols]))


def abs_keep_min(c: Column | str) -> Column:
    """Absolute value of an int, passing the minimum int through unchanged.

    ``abs(-2147483648)`` has no int result: a non-ANSI ``abs`` returns the
    value itself and an ANSI one fails; this gives the former either way.
    """
    c = _col(c)
    return F.when(c == F.lit(_INT_MIN), c).otherwise(F.abs(c))


def round_measure(c: Column | str) -> Column:
    """Round half up to two decimals, keeping the input's type."""
    return F.round(_col(c), 2)
