"""Rank methods for small, already aggregated tables (one row per member).

Windows here have no partition on purpose: they run over one row per
carrier or warehouse, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _order(c: str, ascending: bool) -> Column:
    return F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last()


def standard_rank(c: str, ascending: bool = True) -> Column:
    """1 plus the number of members strictly better (SQL ``RANK``)."""
    return F.rank().over(Window.orderBy(_order(c, ascending))).cast("int")


def dense_rank(c: str, ascending: bool = True) -> Column:
    """Equal values share a rank; the next value takes the next integer."""
    return F.dense_rank().over(Window.orderBy(_order(c, ascending))).cast("int")


def average_rank(c: str, ascending: bool = True) -> Column:
    """Mean position of a tie, truncated: ``floor(rank + (ties - 1) / 2)``.

    Values 1, 2, 2, 2, 3, 3 rank 1, 3, 3, 3, 5, 5.
    """
    ties = F.count(F.lit(1)).over(Window.partitionBy(F.col(c)))
    return F.floor(standard_rank(c, ascending) + (ties - 1) / F.lit(2.0)).cast("int")
