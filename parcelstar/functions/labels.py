"""Categorical labels, buckets, alert statuses and display text as Columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar import config
from parcelstar.functions.numeric import round_half_even


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` only
    removes spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_category(c: Column | str, allowed: Sequence[str], default: str) -> Column:
    """Strip and title-case a label; unknown or NULL labels become ``default``.

    Most labels need no repair and are kept at once, because title-casing
    costs far more than looking a label up."""
    known = F.create_map(*(F.lit(label) for name in allowed for label in (name, name)))
    titled = F.initcap(F.lower(strip_whitespace(c)))
    return F.when(_col(c).isin(list(allowed)), _col(c)).otherwise(F.coalesce(known[titled], F.lit(default)))


def delay_bucket(delay_days: Column | str) -> Column:
    """'On Time' for no delay, then 1-3, 4-7, 8-14 and more than 14 days late."""
    d = _col(delay_days)
    expr = None
    for upper, label in config.DELAY_BUCKETS:
        expr = F.when(d <= upper, F.lit(label)) if expr is None else expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit(config.DELAY_BUCKET_OVERFLOW))


def late_rate_status(rate: Column | str) -> Column:
    """CRITICAL at 25 % or more, WARNING at 15 % or more, else NORMAL."""
    r = _col(rate)
    (hi, hi_status, _), (mid, mid_status, _) = config.LATE_RATE_ALERTS
    return F.when(r >= hi, hi_status).when(r >= mid, mid_status).otherwise(config.LATE_RATE_NORMAL[0])


def late_rate_color(rate: Column | str) -> Column:
    """The dashboard colour that goes with :func:`late_rate_status`."""
    r = _col(rate)
    (hi, _, hi_color), (mid, _, mid_color) = config.LATE_RATE_ALERTS
    return F.when(r >= hi, hi_color).when(r >= mid, mid_color).otherwise(config.LATE_RATE_NORMAL[1])


def one_decimal_text(c: Column | str) -> Column:
    """A number rounded half-even to one place and written with one decimal."""
    return F.format_string("%.1f", round_half_even(c, 1))


def revenue_text(c: Column | str) -> Column:
    """Short revenue text: '1.2M €' from a million, '1.2K €' from a thousand,
    else the whole number of euros, '999 €'."""
    v = _col(c)
    millions = F.format_string("%.1fM €", round_half_even(v / F.lit(1e6), 1))
    thousands = F.format_string("%.1fK €", round_half_even(v / F.lit(1e3), 1))
    units = F.format_string("%.0f €", round_half_even(v, 0))
    return F.when(v >= 1e6, millions).when(v >= 1e3, thousands).otherwise(units)


def grade(value: Column | str, direction: str, edge1: float, edge2: float, edge3: float) -> Column:
    """Grade a KPI as poor, acceptable, good or excellent from three edges.

    ``direction='higher'``: poor below edge1, acceptable below edge2, good up
    to and including edge3, excellent above it.  ``direction='lower'``: poor
    above edge1, acceptable above edge2, good down to and including edge3,
    excellent below it.  NULL values get a NULL grade.
    """
    v = _col(value)
    if direction == "higher":
        g = (F.when(v < edge1, "poor").when(v < edge2, "acceptable")
             .when(v <= edge3, "good").otherwise("excellent"))
    elif direction == "lower":
        g = (F.when(v > edge1, "poor").when(v > edge2, "acceptable")
             .when(v >= edge3, "good").otherwise("excellent"))
    else:
        raise ValueError(f"direction must be 'higher' or 'lower', not {direction!r}")
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(g)
