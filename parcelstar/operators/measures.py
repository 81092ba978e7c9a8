"""Dashboard measures, slicers and time intelligence on the star schema.

* ``MEASURES`` names every dashboard measure once, as a builder of an
  aggregate Column over fact rows; ``measure_by`` evaluates any of them grouped by any fact,
  dimension or calendar attribute, under slicers.
* ``slice_orders`` applies the dashboard slicers.  Slicers on carrier or
  warehouse attributes filter the small dimension first and semi-join it to
  the fact, and a date or year slicer also emits a predicate on
  ``order_year_month`` so that a fact laid out by month is pruned at the scan.
* Time measures work at month grain on a dense month spine, so calendar
  windows (previous month, same month last year, three months, year to
  date) are ``rangeBetween`` frames over one row per month.
* Ranking measures ignore slicers on the ranked dimension: the other
  slicers apply, the members are aggregated and ranked, and only then are
  the dimension's own slicers applied.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions import aggregates as A
from parcelstar.functions.labels import late_rate_color, late_rate_status
from parcelstar.functions.numeric import MONEY, pct, pct_or_zero

# --------------------------------------------------------------------------
# Named measures (unrounded)
# --------------------------------------------------------------------------

MEASURES: dict[str, Callable[[], Column]] = {
    # volume
    "total_orders": lambda: A.orders(),
    "delivered_orders": lambda: F.count_if(F.col("order_status") == "Delivered"),
    "cancelled_orders": lambda: F.count_if(F.col("order_status") == "Cancelled"),
    "total_items_shipped": lambda: A.items(),
    "filtered_orders_count": lambda: A.orders(),
    # financial
    "total_revenue": lambda: A.money_total("order_value"),
    "total_shipping_cost": lambda: A.money_total("shipping_cost"),
    "avg_order_value": lambda: A.money_avg("order_value"),
    "avg_shipping_cost": lambda: A.money_avg("shipping_cost"),
    "shipping_cost_ratio_pct": lambda: pct_or_zero(F.sum(F.col("shipping_cost").cast(MONEY)),
                                           F.sum(F.col("order_value").cast(MONEY))),
    "late_revenue": lambda: A.money_total_when_late("order_value"),
    # delivery
    "avg_lead_time_days": lambda: A.mean("lead_time_days"),
    "avg_delay_days": lambda: A.mean("delay_days"),
    "avg_delay_when_late": lambda: A.mean_when_late("delay_days"),
    "late_orders_count": lambda: A.late(),
    "on_time_rate_pct": lambda: A.on_time_rate(),
    "late_rate_pct": lambda: A.late_rate(),
    "max_delay_days": lambda: F.max(F.col("delay_days")),
}


def measure(name: str) -> Column:
    """The aggregate Column of a named measure, aliased to its name."""
    try:
        return MEASURES[name]().alias(name)
    except KeyError:
        raise KeyError(f"unknown measure {name!r}; known: {sorted(MEASURES)}") from None


# --------------------------------------------------------------------------
# Slicers
# --------------------------------------------------------------------------

# Slicers answered by a dimension attribute: slicer -> (dimension, key).
_DIMENSION_SLICERS = {
    "carrier_name": ("carrier", "carrier_id"),
    "carrier_type": ("carrier", "carrier_id"),
    "warehouse_name": ("warehouse", "warehouse_id"),
}
_FACT_SLICERS = ("order_year", "region", "country", "order_status", "priority_level", "is_late")
SLICERS = ("order_date", "year_quarter", *_FACT_SLICERS, *_DIMENSION_SLICERS)

# Saved slicer presets of the dashboard.
PRESETS: dict[str, dict] = {
    "europe": {"region": ["Europe"]},
    "critical_late": {"priority_level": ["Critical"], "is_late": [1]},
    "year_2024": {"order_year": [2024]},
}


def _as_list(v) -> list:
    return list(v) if isinstance(v, (list, tuple, set, frozenset)) else [v]


def _fact_predicate(filters: Mapping) -> Column | None:
    cond = None

    def add(c: Column):
        nonlocal cond
        cond = c if cond is None else cond & c

    if filters.get("order_date") is not None:
        lo, hi = filters["order_date"]
        add(F.col("order_date").between(F.to_date(F.lit(str(lo))), F.to_date(F.lit(str(hi)))))
        # The same range on the month column lets a month-partitioned fact skip files.
        add(F.col("order_year_month").between(F.lit(str(lo)[:7]), F.lit(str(hi)[:7])))
    if filters.get("order_year") is not None:
        years = [int(y) for y in _as_list(filters["order_year"])]
        add(F.col("order_year").isin(years))
        add(F.col("order_year_month").between(F.lit(f"{min(years):04d}-01"), F.lit(f"{max(years):04d}-12")))
    if filters.get("year_quarter") is not None:
        yq = F.concat(F.col("order_year").cast("string"), F.lit("-Q"), F.col("order_quarter").cast("string"))
        add(yq.isin(_as_list(filters["year_quarter"])))
    for name in ("region", "country", "order_status", "priority_level", "is_late"):
        if filters.get(name) is not None:
            add(F.col(name).isin(_as_list(filters[name])))
    return cond


def _dimension_filter(star, filters: Mapping, which: str) -> DataFrame | None:
    """Keys of the carrier or warehouse dimension that pass its slicers."""
    names = [n for n, (dim, _) in _DIMENSION_SLICERS.items() if dim == which and filters.get(n) is not None]
    if not names:
        return None
    dim = star.dim_carrier if which == "carrier" else star.dim_warehouse
    key = "carrier_id" if which == "carrier" else "warehouse_id"
    cond = None
    for n in names:
        c = F.col(n).isin(_as_list(filters[n]))
        cond = c if cond is None else cond & c
    return dim.filter(cond).select(key)


def slice_orders(star, filters: Mapping | None = None, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows that pass every given slicer (ANDed).

    List slicers keep rows whose value is in the list, compared exactly;
    ``order_date`` is an inclusive ``(start, end)`` pair.  A row whose
    carrier or warehouse is unknown fails any slicer on that dimension.
    """
    filters = dict(filters or {})
    unknown = set(filters) - set(SLICERS)
    if unknown:
        raise ValueError(f"unknown slicers {sorted(unknown)}; known: {SLICERS}")
    df = star.fact if fact is None else fact
    cond = _fact_predicate(filters)
    if cond is not None:
        df = df.filter(cond)
    for which, key in (("carrier", "carrier_id"), ("warehouse", "warehouse_id")):
        keys = _dimension_filter(star, filters, which)
        if keys is not None:
            df = df.join(F.broadcast(keys), key, "left_semi")
    return df


def without(filters: Mapping | None, *names: str) -> dict:
    """The slicers minus those named (to lift a dimension's own slicers)."""
    return {k: v for k, v in (filters or {}).items() if k not in names}


# --------------------------------------------------------------------------
# measure_by
# --------------------------------------------------------------------------

_CARRIER_ATTRS = ("carrier_name", "carrier_type", "service_level")
_WAREHOUSE_ATTRS = ("warehouse_name", "city", "warehouse_region", "warehouse_country")
_CUSTOMER_ATTRS = ("customer_segment", "industry", "customer_country", "customer_region")
_PRODUCT_ATTRS = ("product_name", "category", "subcategory")
_DATE_ATTRS = ("year", "quarter", "month", "month_name", "month_abbr", "week", "day_of_month",
               "day_of_week", "day_name", "is_weekend", "year_month", "year_quarter")
DATE_ROLES = {"order": "order_date_key", "expected": "expected_date_key", "actual": "actual_date_key"}


def measure_by(star, measures: Sequence[str], by: Sequence[str] = (), filters: Mapping | None = None,
               date_role: str = "order") -> DataFrame:
    """Evaluate named measures grouped by fact, dimension or calendar
    attributes, under slicers.

    Calendar attributes (year, month, year_month, ...) come from the date
    dimension through the chosen role: the order, expected or actual date.
    Only the dimensions that ``by`` needs are joined; the fixed carrier,
    warehouse and product lists and the calendar are broadcast, customers
    (which grow with the data) are joined by the planner's choice.
    """
    if date_role not in DATE_ROLES:
        raise ValueError(f"date_role must be one of {sorted(DATE_ROLES)}")
    by = list(by)
    fact = slice_orders(star, filters)
    fact_cols = set(fact.columns)
    for attr in by:
        if attr not in fact_cols and attr not in (
                _CARRIER_ATTRS + _WAREHOUSE_ATTRS + _CUSTOMER_ATTRS + _PRODUCT_ATTRS + _DATE_ATTRS):
            raise ValueError(f"unknown attribute {attr!r}")
    df = fact
    if any(a in _CARRIER_ATTRS for a in by):
        df = df.join(F.broadcast(star.dim_carrier), "carrier_id", "left")
    if any(a in _WAREHOUSE_ATTRS for a in by):
        wh = star.dim_warehouse.select(
            "warehouse_id", "warehouse_name", "city", F.col("region").alias("warehouse_region"),
            F.col("country").alias("warehouse_country"))
        df = df.join(F.broadcast(wh), "warehouse_id", "left")
    if any(a in _CUSTOMER_ATTRS for a in by):
        cust = star.dim_customer.select(
            "customer_id", "customer_segment", "industry", F.col("country").alias("customer_country"),
            F.col("region").alias("customer_region"))
        df = df.join(cust, "customer_id", "left")
    if any(a in _PRODUCT_ATTRS for a in by):
        prod = star.dim_product.select(F.col("product_id").alias("main_product_id"), *_PRODUCT_ATTRS)
        df = df.join(prod, "main_product_id", "left")
    dates = [a for a in by if a in _DATE_ATTRS and a not in fact_cols]
    if dates:
        cal = star.dim_date.select(F.col("date_key").alias(DATE_ROLES[date_role]), *dates)
        df = df.join(F.broadcast(cal), DATE_ROLES[date_role], "left")
    aggs = [measure(m) for m in measures]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return out.orderBy(*by) if by else out


def dashboard_measures(star) -> DataFrame:
    """The dashboard's volume, financial and delivery measures per order
    year, unrounded."""
    names = ["total_orders", "delivered_orders", "cancelled_orders", "total_items_shipped", "total_revenue",
             "total_shipping_cost", "avg_order_value", "avg_shipping_cost", "shipping_cost_ratio_pct",
             "late_revenue", "avg_lead_time_days", "avg_delay_days", "avg_delay_when_late",
             "late_orders_count", "on_time_rate_pct", "late_rate_pct", "max_delay_days"]
    return measure_by(star, names, by=["order_year"])


# --------------------------------------------------------------------------
# Ranking and comparison measures
# --------------------------------------------------------------------------

def _carrier_rates(star, filters: Mapping | None) -> DataFrame:
    fact = slice_orders(star, without(filters, "carrier_name", "carrier_type"))
    return fact.groupBy("carrier_id").agg(A.orders().alias("total_orders"), A.late().alias("late_orders"))


def _lift_back(star, df: DataFrame, filters: Mapping | None, which: str) -> DataFrame:
    keys = _dimension_filter(star, filters or {}, which)
    key = "carrier_id" if which == "carrier" else "warehouse_id"
    return df if keys is None else df.join(F.broadcast(keys), key, "left_semi")


def carrier_late_rate_vs_avg(star, filters: Mapping | None = None) -> DataFrame:
    """Each carrier's late rate minus the pooled rate of all carriers, in
    points.  The pooled rate ignores carrier slicers, keeps the others."""
    per = _carrier_rates(star, filters)
    w = Window.partitionBy()
    per = per.withColumns({
        "late_rate_pct": pct("late_orders", "total_orders"),
        "pooled_late_rate_pct": pct(F.sum("late_orders").over(w), F.sum("total_orders").over(w)),
    }).withColumn("gap_points", F.col("late_rate_pct") - F.col("pooled_late_rate_pct"))
    per = _lift_back(star, per, filters, "carrier")
    return (per.join(F.broadcast(star.dim_carrier.select("carrier_id", "carrier_name")), "carrier_id", "left")
            .select("carrier_id", "carrier_name", "total_orders", "late_rate_pct", "pooled_late_rate_pct",
                    "gap_points")
            .orderBy("carrier_id"))


def carrier_rank_by_late_rate(star, filters: Mapping | None = None) -> DataFrame:
    """Carriers with orders ranked by late rate, lowest first: dense rank
    and standard (``RANK``) rank.  Carrier slicers apply after ranking."""
    per = _carrier_rates(star, filters).withColumn("late_rate_pct", pct("late_orders", "total_orders"))
    w = Window.orderBy(F.col("late_rate_pct").asc())
    per = per.withColumns({"dense_rank": F.dense_rank().over(w).cast("int"),
                           "standard_rank": F.rank().over(w).cast("int")})
    per = _lift_back(star, per, filters, "carrier")
    return (per.join(F.broadcast(star.dim_carrier.select("carrier_id", "carrier_name")), "carrier_id", "left")
            .select("carrier_id", "carrier_name", "late_rate_pct", "dense_rank", "standard_rank")
            .orderBy("dense_rank", "carrier_id"))


def warehouse_rank_by_volume(star, filters: Mapping | None = None) -> DataFrame:
    """Warehouses with orders, densely ranked by order count, busiest
    first.  Warehouse slicers apply after ranking."""
    fact = slice_orders(star, without(filters, "warehouse_name"))
    per = fact.groupBy("warehouse_id").agg(A.orders().alias("total_orders"))
    per = per.withColumn("volume_rank", F.dense_rank().over(Window.orderBy(F.col("total_orders").desc())).cast("int"))
    per = _lift_back(star, per, filters, "warehouse")
    return (per.join(F.broadcast(star.dim_warehouse.select("warehouse_id", "warehouse_name")), "warehouse_id", "left")
            .select("warehouse_id", "warehouse_name", "total_orders", "volume_rank")
            .orderBy("volume_rank", "warehouse_id"))


# --------------------------------------------------------------------------
# Time intelligence at month grain
# --------------------------------------------------------------------------

def _month_index(year: Column, month: Column) -> Column:
    return year.cast("int") * 12 + month.cast("int") - 1


def _year_month_text(idx: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def monthly_series(fact: DataFrame, **aggs: Column) -> DataFrame:
    """One row per calendar month from the first to the last order month,
    empty months included with the given aggregates at 0.

    Columns: ``month_idx`` (consecutive integers), ``year``, ``year_month``
    and one column per aggregate.  The fact is aggregated per month first;
    the spine is built from that month table's bounds (a scalar subquery),
    so nothing proportional to the fact is ever generated or collected.
    """
    per = fact.groupBy(_month_index(F.col("order_year"), F.col("order_month")).alias("month_idx")).agg(
        *[c.alias(n) for n, c in aggs.items()])
    bounds = per.agg(F.struct(F.min("month_idx").alias("lo"), F.max("month_idx").alias("hi"))).scalar()
    spine = (per.sparkSession.range(1)
             .select(F.explode(F.sequence(bounds["lo"], bounds["hi"])).alias("month_idx"))
             .filter(F.col("month_idx").isNotNull()))
    out = spine.join(per, "month_idx", "left")
    zero = {n: F.coalesce(F.col(n), F.lit(0).cast(per.schema[n].dataType)) for n in aggs}
    return out.withColumns(zero).withColumns({
        "year": F.floor(F.col("month_idx") / 12).cast("int"),
        "year_month": _year_month_text(F.col("month_idx")),
    })


def _calendar(lo: int, hi: int):
    return Window.orderBy("month_idx").rangeBetween(lo, hi)


def orders_mom_growth(fact: DataFrame) -> DataFrame:
    """Orders per calendar month and growth against the previous calendar
    month; empty months count as 0, and growth from 0 is 0."""
    s = monthly_series(fact, total_orders=A.orders())
    prev = F.coalesce(F.sum("total_orders").over(_calendar(-1, -1)), F.lit(0)).cast("long")
    s = s.withColumn("previous_orders", prev)
    growth = pct_or_zero(F.col("total_orders") - F.col("previous_orders"), F.col("previous_orders"))
    return (s.withColumn("mom_growth_pct", growth)
            .select("year_month", "total_orders", "previous_orders", "mom_growth_pct").orderBy("year_month"))


def revenue_yoy_growth(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per calendar month, or per ``year``, and growth against the
    same one a year earlier (0 when that has no revenue or precedes the data)."""
    s = monthly_series(fact, _revenue=F.sum(F.col("order_value").cast(MONEY)))
    name, year_before = "year_month", _calendar(-12, -12)
    if grain == "year":
        s = s.groupBy("year").agg(F.sum("_revenue").alias("_revenue"))
        name, year_before = "year", Window.orderBy("year").rangeBetween(-1, -1)
    s = s.withColumn("_prev", F.coalesce(F.sum("_revenue").over(year_before), F.lit(0).cast(MONEY)))
    growth = pct_or_zero(F.col("_revenue") - F.col("_prev"), F.col("_prev"))
    return (s.select(name, F.col("_revenue").cast("double").alias("total_revenue"),
                     F.col("_prev").cast("double").alias("previous_year_revenue"), growth.alias("yoy_growth_pct"))
            .orderBy(name))


def year_to_date(fact: DataFrame) -> DataFrame:
    """Orders and revenue per month and accumulated from January, restarting
    each year."""
    s = monthly_series(fact, total_orders=A.orders(), _revenue=F.sum(F.col("order_value").cast(MONEY)))
    ytd = Window.partitionBy("year").orderBy("month_idx").rowsBetween(Window.unboundedPreceding, 0)
    return (s.select("year_month", "total_orders", F.col("_revenue").cast("double").alias("total_revenue"),
                     F.sum("total_orders").over(ytd).cast("long").alias("orders_ytd"),
                     F.sum("_revenue").over(ytd).cast("double").alias("revenue_ytd"))
            .orderBy("year_month"))


def late_rate_3m_pooled(fact: DataFrame) -> DataFrame:
    """Late rate pooled over each month and the two calendar months before
    it (0 when those months hold no orders)."""
    s = monthly_series(fact, _orders=A.orders(), _late=A.late())
    w = _calendar(-2, 0)
    s = s.withColumns({"orders_3m": F.sum("_orders").over(w).cast("long"),
                       "late_3m": F.sum("_late").over(w).cast("long")})
    return (s.select("year_month", "orders_3m", "late_3m",
                     pct_or_zero("late_3m", "orders_3m").alias("late_rate_3m_pct"))
            .orderBy("year_month"))


# --------------------------------------------------------------------------
# Alerts and display measures
# --------------------------------------------------------------------------

def late_rate_alerts(fact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Per carrier with orders: unrounded late rate, alert status, colour."""
    per = fact.groupBy("carrier_id").agg(A.late_rate().alias("late_rate_pct"))
    return (per.join(F.broadcast(dim_carrier.select("carrier_id", "carrier_name")), "carrier_id", "left")
            .select("carrier_id", "carrier_name", "late_rate_pct",
                    late_rate_status("late_rate_pct").alias("status"),
                    late_rate_color("late_rate_pct").alias("color"))
            .orderBy("carrier_id"))


def delay_alerts(fact: DataFrame) -> DataFrame:
    """One row: critical late orders, late orders, worst delay, mean delay
    of late orders and their revenue, unrounded."""
    return fact.agg(
        F.count_if((F.col("is_late") == 1) & (F.col("priority_level") == "Critical")).alias("critical_late_orders"),
        A.late().alias("late_orders"),
        F.max("delay_days").alias("max_delay_days"),
        A.mean_when_late().alias("avg_delay_when_late"),
        A.money_total_when_late("order_value").alias("late_revenue"),
    ).withColumn("late_orders", F.coalesce("late_orders", F.lit(0).cast("long")))


def selected_value(c: Column | str, default: str) -> Column:
    """Aggregate: the only value of ``c`` in scope, else ``default``
    (for example 'All Carriers')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.min(col) == F.max(col), F.min(col)).otherwise(F.lit(default))
