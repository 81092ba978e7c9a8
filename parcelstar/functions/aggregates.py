"""Aggregate Columns shared by every KPI table, view and report.

Each builder returns an aggregate expression for ``groupBy(...).agg``.  All
of them are algebraic (count, sum, exact decimal sum), so Spark combines
them map-side before the shuffle and a hot group never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.functions.numeric import money_mean, money_sum, pct


def orders() -> Column:
    """Number of fact rows (orders)."""
    return F.count(F.lit(1))


def late() -> Column:
    """Number of late orders (sum of the 0/1 ``is_late`` flag)."""
    return F.sum(F.col("is_late")).cast("long")


def on_time() -> Column:
    """Number of orders that are not late."""
    return F.count_if(F.col("is_late") == 0)


def late_rate() -> Column:
    """100 x late / orders, unrounded."""
    return pct(late(), orders())


def on_time_rate() -> Column:
    """100 x on-time / orders, unrounded."""
    return pct(on_time(), orders())


def mean(c: str) -> Column:
    """Mean of an integer column (days); NULLs skipped."""
    return F.avg(F.col(c)).cast("double")


def money_total(c: str) -> Column:
    """Exact sum of an amount column."""
    return money_sum(c)


def money_avg(c: str) -> Column:
    """Mean of an amount column from its exact sum; NULLs skipped."""
    return money_mean(c)


def mean_when_late(c: str = "delay_days") -> Column:
    """Mean of ``c`` over late rows; NULL when none is late."""
    return F.avg(F.when(F.col("is_late") == 1, F.col(c))).cast("double")


def money_total_when_late(c: str = "order_value") -> Column:
    """Exact sum of ``c`` over late rows; NULL when none is late."""
    return money_sum(F.when(F.col("is_late") == 1, F.col(c)))


def items() -> Column:
    """Sum of total_items; NULL (orders without lines) counts as nothing."""
    return F.sum(F.col("total_items")).cast("long")


def items_or_zero() -> Column:
    """Sum of total_items, 0 when every order lacks lines."""
    return F.coalesce(items(), F.lit(0).cast("long"))
