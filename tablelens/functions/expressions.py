"""Column expressions shared by the jobs.

All of them are native Spark expressions, so they stay inside whole-stage code
generation. Numeric rules:

* Money is summed and rounded as DECIMAL, exactly and independently of row order, and
  cast to DOUBLE last.
* Ratios divide with ``try_divide``: a zero or NULL divisor gives NULL instead of an error.
* A ratio that is rounded is divided as DECIMAL first, so a tie such as 1.005 rounds away
  from zero. ``round_double`` is for measures that are DOUBLE by nature, such as means of
  ratings; it rounds their binary value.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_double(c: str | Column, digits: int) -> Column:
    """Round a DOUBLE half away from zero to ``digits`` places."""
    x = col(c).cast("double")
    if digits == 0:
        return F.round(x, 0)
    scale = float(10**digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def round_money(c: str | Column, digits: int) -> Column:
    """Round an exact DECIMAL half away from zero, then cast to DOUBLE."""
    return F.round(col(c), digits).cast("double")


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``num / den * scale`` in DOUBLE; NULL when ``den`` is 0 or NULL."""
    q = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return q * F.lit(float(scale)) if scale != 1.0 else q


def exact_ratio(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """``num * scale / den`` of exact numbers as DECIMAL with 12 places, for rounding.

    NULL when ``den`` is 0 or NULL. Operands may have 22 digits before the point.
    """
    top = (col(num) * F.lit(int(scale))).cast("decimal(26,4)")
    return F.try_divide(top, col(den).cast("decimal(26,4)"))


def ranking_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` of exact numbers as DECIMAL with 16 places, so that equal ratios rank equally.

    As DOUBLEs, 0.1 / 0.3 and 0.3 / 0.9 differ. Operands may have 18 digits before the point.
    """
    return F.try_divide(col(num).cast("decimal(22,4)"), col(den).cast("decimal(22,4)"))


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """Percent change ``(current - previous) / previous * 100``; NULL without a usable base.

    Exact DECIMAL, ready for rounding. The base keeps its sign, so recovering from a loss
    shows as negative.
    """
    return exact_ratio(col(current) - col(previous), previous, 100)


def any_null(cols) -> Column:
    """True when any of ``cols`` is NULL. An empty string is present."""
    return reduce(or_, [col(c).isNull() for c in cols])


def classify(cond: Column, yes, no) -> Column:
    """``yes`` where ``cond`` is true; ``no`` where it is false or unknown (NULL)."""
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def fingerprint(*cols: str | Column) -> Column:
    """Concatenate the text of ``cols`` with no separator, NULL counting as empty.

    Decimals print with their full scale (215.8500), integers as integers. Different
    rows can collide, e.g. ('ab', 'c') and ('a', 'bc').
    """
    return F.concat_ws("", *[col(c).cast("string") for c in cols])


def percent_label(c: str | Column, digits: int = 3) -> Column:
    """Write a rounded number with up to ``digits`` places and a trailing '%'.

    Trailing zeros and a trailing point are removed: 0.250 gives '0.25%', 0 gives '0%',
    10 gives '10%'. A NULL number gives a bare '%'.
    """
    text = col(c).cast(f"decimal(38,{digits})").cast("string")
    text = F.regexp_replace(text, r"\.?0+$", "") if digits > 0 else text
    return F.concat_ws("", text, F.lit("%"))


def undiscount(amount: str | Column, discount: str | Column) -> Column:
    """Amount before a fractional discount, ``amount / (1 - discount)``, as exact DECIMAL.

    NULL for a full discount (1.00) or a NULL operand.
    """
    return F.try_divide(col(amount), F.lit(1) - col(discount))


def rate_per(parts, base: str | Column, per: int, digits: int) -> Column:
    """``round(sum(parts) / base * per, digits)``; any NULL part or a zero base gives NULL."""
    total = reduce(lambda a, b: a + b, [col(p) for p in parts])
    return round_money(exact_ratio(total, base, per), digits)
