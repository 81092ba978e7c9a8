"""Rounding, exact money sums, safe ratios and percentages as Columns.

Money is summed as a decimal so that totals and means do not depend on how
the rows happen to be partitioned; the result is cast back to double.
Rounding is half-to-even on ``x * 10**n``, which is how NumPy and pandas round.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale that holds every money amount the job produces exactly (2-place
# amounts and the 4-place outlier cap) and its summation type.
MONEY = DecimalType(18, 4)

# Amounts below this are added up as whole numbers of 1/10,000 by small_group_sum:
# 90 million of them fit a long.
SMALL_AMOUNT = 1e7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even: ``rint(x * 10^n) / 10^n``."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def r2(c: Column | str) -> Column:
    return round_half_even(c, 2)


def r4(c: Column | str) -> Column:
    return round_half_even(c, 4)


def money_sum(c: Column | str) -> Column:
    """Exact sum of an amount column, as a double; NULL when all are NULL."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def small_group_sum(c: Column | str) -> Column:
    """:func:`money_sum` for groups of at most 90 million rows, such as the
    lines of an order, without a decimal per row.

    An amount of at most 4 places is a whole number of 1/10,000 and is added
    as such; one with more places is first rounded as a decimal.  Large amounts
    are added up as decimals beside them."""
    c = _col(c)
    small, units = F.abs(c) < SMALL_AMOUNT, F.rint(c * F.lit(1e4))
    rounded = (c.cast(MONEY) * F.lit(10_000)).cast("long")
    low = F.sum(F.when(small, F.when(units / F.lit(1e4) == c, units.cast("long")).otherwise(rounded)))
    high = F.sum(F.when(~small, c.cast(MONEY)))
    both = F.coalesce(low, F.lit(0)).cast("decimal(20,0)") * F.lit(Decimal("0.0001")) + F.coalesce(high, F.lit(0).cast(MONEY))
    return (F.when(high.isNull() & (F.abs(low) <= 2**53), low / F.lit(1e4))
            .when(low.isNotNull() | high.isNotNull(), both.cast("double")))


def money_mean(c: Column | str) -> Column:
    """Mean of an amount column from its exact sum; NULLs are skipped."""
    return F.try_divide(money_sum(c), F.count(_col(c)).cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))


def pct_or_zero(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den``, 0 when ``den`` is 0 (the dashboard convention)."""
    return F.coalesce(pct(num, den), F.lit(0.0))


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """``100 * (current / previous - 1)``, NULL when ``previous`` is 0 or NULL."""
    ratio = F.try_divide(_col(current).cast("double"), _col(previous).cast("double"))
    return F.lit(100.0) * (ratio - F.lit(1.0))


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into NULL so that it counts as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_number(c: Column | str, kind: str = "double", fill: float | None = None) -> Column:
    """A text field as a number; what is no plain decimal number of that
    kind (``1.5f``, ``1,000``, a fraction for an integer) becomes ``fill``."""
    c = _col(c)
    plain = r"\A[+-]?\d+\z" if kind in ("int", "bigint") else r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
    number = F.when(c.rlike(plain), c.try_cast(kind))
    return number if fill is None else F.coalesce(number, F.lit(fill).cast(kind))
