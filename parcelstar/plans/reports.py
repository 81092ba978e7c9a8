"""Datasets behind the dashboard pages and the exploratory analyses.

Each report aggregates the fact (or the wide analytics table) by its keys
first, then derives rates, shares, centres, ranks or running sums over the
aggregated rows, which number at most carriers x months or warehouses x
months.  Dimension attributes are looked up after aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar import config
from parcelstar.functions import aggregates as A
from parcelstar.functions.labels import grade, late_rate_status, one_decimal_text, revenue_text
from parcelstar.functions.numeric import MONEY, growth_pct, pct, r2, round_half_even, safe_ratio
from parcelstar.operators.measures import slice_orders
from parcelstar.operators.quantiles import exact_quantiles


def _known(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key is in a small dimension (semi join)."""
    return fact.join(F.broadcast(dim.select(key)), key, "left_semi")


def _whole(w=None):
    return Window.partitionBy() if w is None else w


# --------------------------------------------------------------------------
# Executive page
# --------------------------------------------------------------------------

def executive_summary(fact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """One row of headline figures: volumes, money, rates, the best and
    worst carrier by rounded late rate, the mean carrier rate, the region
    with the highest rounded late rate and the revenue of late orders."""
    head = fact.agg(
        A.orders().alias("total_orders"),
        A.money_total("order_value").alias("total_revenue"),
        A.money_total("shipping_cost").alias("total_shipping_cost"),
        A.money_avg("order_value").alias("avg_order_value"),
        A.mean("lead_time_days").alias("avg_lead_time"),
        A.on_time_rate().alias("on_time_rate_pct"),
        A.late_rate().alias("late_rate_pct"),
        A.mean_when_late().alias("avg_delay_when_late"),
        (F.lit(100.0) * A.money_avg("shipping_cost_ratio")).alias("shipping_ratio_pct"),
        F.coalesce(A.money_total_when_late("order_value"), F.lit(0.0)).alias("revenue_at_risk"),
    ).withColumn("revenue_at_risk_pct", pct("revenue_at_risk", "total_revenue"))
    carriers = (_known(fact, dim_carrier, "carrier_id").groupBy("carrier_id").agg(r2(A.late_rate()).alias("rate"))
                .join(F.broadcast(dim_carrier.select("carrier_id", "carrier_name")), "carrier_id"))
    best_worst = carriers.agg(F.struct(
        F.min_by("carrier_name", F.struct("rate", "carrier_id")).alias("best_carrier"),
        F.max_by("carrier_name", F.struct("rate", "carrier_id")).alias("worst_carrier"),
        F.avg("rate").alias("mean_carrier_late_rate_pct"),
    )).scalar()
    regions = fact.groupBy("region").agg(r2(A.late_rate()).alias("rate"))
    worst_region = _worst_region(regions)
    return head.select(
        "total_orders", "total_revenue", "total_shipping_cost", "avg_order_value", "avg_lead_time",
        "on_time_rate_pct", "late_rate_pct", "avg_delay_when_late", "shipping_ratio_pct",
        best_worst["best_carrier"].alias("best_carrier"),
        best_worst["worst_carrier"].alias("worst_carrier"),
        best_worst["mean_carrier_late_rate_pct"].alias("mean_carrier_late_rate_pct"),
        worst_region.alias("worst_region"),
        "revenue_at_risk", "revenue_at_risk_pct",
    )


def _worst_region(regions: DataFrame):
    """Scalar: the region with the highest rate, ties to the smallest name
    (a missing region sorts first).  Runs over one row per region."""
    ranked = regions.withColumn(
        "_pos", F.row_number().over(Window.orderBy(F.col("rate").desc(), F.col("region").asc_nulls_first())))
    return ranked.filter(F.col("_pos") == 1).select("region").scalar()


# --------------------------------------------------------------------------
# Distributions and trends
# --------------------------------------------------------------------------

def value_counts(fact: DataFrame, attributes: Sequence[str] = ("order_status", "priority_level")) -> DataFrame:
    """Order count and share for each value of each attribute."""
    parts = []
    for attr in attributes:
        per = fact.groupBy(F.col(attr).alias("value")).agg(A.orders().alias("order_count"))
        parts.append(per.withColumn("attribute", F.lit(attr))
                     .withColumn("share_pct", pct("order_count", F.sum("order_count").over(_whole()))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.select("attribute", "value", "order_count", "share_pct")
            .orderBy("attribute", F.col("order_count").desc(), "value"))


def monthly_late_trend(fact: DataFrame, window: int = 3) -> DataFrame:
    """Monthly orders, late orders, revenue, lead time and the raw late
    rate, its mean over up to ``window`` observed months and over all."""
    per = fact.groupBy("order_year_month").agg(
        A.orders().alias("total_orders"), A.late().alias("late_orders"),
        A.money_total("order_value").alias("total_revenue"), A.mean("lead_time_days").alias("avg_lead_time"))
    per = per.withColumn("late_rate_pct", pct("late_orders", "total_orders"))
    rolling = Window.orderBy("order_year_month").rowsBetween(-(window - 1), 0)
    return (per.withColumns({"rolling_late_pct": F.avg("late_rate_pct").over(rolling),
                             "mean_late_pct": F.avg("late_rate_pct").over(_whole())})
            .select("order_year_month", "total_orders", "late_orders", "total_revenue", "avg_lead_time",
                    "late_rate_pct", "rolling_late_pct", "mean_late_pct")
            .orderBy("order_year_month"))


def carrier_quadrants(fact: DataFrame, dim_carrier: DataFrame, center: str = "median") -> DataFrame:
    """Each known carrier placed in a cost versus late-rate quadrant
    against the median (or mean) carrier."""
    per = (_known(fact, dim_carrier, "carrier_id").groupBy("carrier_id").agg(
        A.orders().alias("total_orders"), A.mean("lead_time_days").alias("avg_lead_time"),
        A.mean("delay_days").alias("avg_delay"), A.money_avg("shipping_cost").alias("avg_shipping"),
        r2(A.late_rate()).alias("late_rate_pct")))
    centre = {"median": F.median, "mean": F.avg}[center]
    w = _whole()
    per = per.withColumns({"cost_center": centre("avg_shipping").over(w).cast("double"),
                           "rate_center": centre("late_rate_pct").over(w).cast("double")})
    high_cost = F.col("avg_shipping") > F.col("cost_center")
    high_rate = F.col("late_rate_pct") > F.col("rate_center")
    quadrant = (F.when(~high_cost & ~high_rate, "low cost, reliable")
                .when(high_cost & ~high_rate, "high cost, reliable")
                .when(~high_cost & high_rate, "low cost, unreliable")
                .otherwise("high cost, unreliable"))
    return (per.join(F.broadcast(dim_carrier), "carrier_id", "left")
            .select("carrier_id", "carrier_name", "carrier_type", "total_orders", "avg_lead_time", "avg_delay",
                    "avg_shipping", "late_rate_pct", "cost_center", "rate_center", quadrant.alias("quadrant"))
            .orderBy("carrier_id"))


def delay_histogram(fact: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of late orders' delays between the smallest
    and largest delay; the last bin includes the maximum and empty bins
    appear with count 0."""
    late = fact.filter(F.col("is_late") == 1).select(F.col("delay_days").cast("double").alias("d"))
    lo_hi = late.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    lo_hi = lo_hi.select(F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                         F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    # One scalar subquery holds both values; Spark runs it once and reuses it.
    ends = lo_hi.select(F.struct("lo", "hi")).scalar()
    lo, span = ends["lo"], ends["hi"] - ends["lo"]
    # Multiplied before divided: a rounded bin width would misplace values on an edge.
    idx = F.least(F.floor((F.col("d") - lo) * bins / span).cast("int") + 1, F.lit(bins))
    counts = late.groupBy(idx.alias("bin")).agg(A.orders().alias("order_count"))
    spine = (fact.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
             .filter(lo.isNotNull()))
    return (spine.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * span / bins).alias("bin_start"),
                    (lo + F.col("bin") * span / bins).alias("bin_end"),
                    F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"))
            .orderBy("bin"))


# --------------------------------------------------------------------------
# Heatmaps and matrices
# --------------------------------------------------------------------------

def warehouse_month_heatmap(fact: DataFrame, dim_warehouse: DataFrame, last_n: int = 12) -> DataFrame:
    """Late rate (one decimal) by warehouse name over the ``last_n`` latest
    observed months; warehouses sharing a name are averaged, and a name
    without orders in a month gets NULL."""
    per = (_known(fact, dim_warehouse, "warehouse_id").groupBy("warehouse_id", "order_year_month")
           .agg(A.late_rate().alias("rate")))
    months = per.select("order_year_month").distinct()
    recent = months.withColumn(
        "_pos", F.row_number().over(Window.orderBy(F.col("order_year_month").desc()))).filter(F.col("_pos") <= last_n)
    recent_list = recent.agg(F.collect_list("order_year_month")).scalar()
    names = dim_warehouse.select("warehouse_id", "warehouse_name")
    cells = (per.join(F.broadcast(recent.select("order_year_month")), "order_year_month", "left_semi")
             .join(F.broadcast(names), "warehouse_id")
             .groupBy("warehouse_name", "order_year_month").agg(F.avg("rate").alias("rate")))
    grid = (cells.select("warehouse_name").distinct()
            .select("warehouse_name", F.explode(recent_list).alias("order_year_month")))
    return (grid.join(cells, ["warehouse_name", "order_year_month"], "left")
            .select("warehouse_name", "order_year_month", round_half_even("rate", 1).alias("late_rate"))
            .orderBy("warehouse_name", "order_year_month"))


def warehouse_seasonal_heatmap(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Late rate by warehouse name and calendar month (Jan to Dec), all
    years pooled and warehouses sharing a name pooled."""
    per = (_known(fact, dim_warehouse, "warehouse_id").groupBy("warehouse_id", "order_month")
           .agg(A.orders().alias("n"), A.late().alias("late")))
    per = (per.join(F.broadcast(dim_warehouse.select("warehouse_id", "warehouse_name")), "warehouse_id")
           .groupBy("warehouse_name", "order_month").agg(F.sum("n").alias("total_orders"), F.sum("late").alias("late")))
    abbr = F.date_format(F.make_date(F.lit(2000), F.col("order_month"), F.lit(1)), "MMM")
    return (per.select("warehouse_name", abbr.alias("month_abbr"), F.col("total_orders").cast("long"),
                       pct("late", "total_orders").alias("late_rate_pct"), "order_month")
            .orderBy("warehouse_name", "order_month").drop("order_month"))


def region_priority_mix(fact: DataFrame) -> DataFrame:
    """Order counts by warehouse region and priority level."""
    from parcelstar.plans.kpis import priority_order
    return (fact.groupBy("region", "priority_level").agg(A.orders().alias("total_orders"))
            .orderBy(F.col("region").asc_nulls_first(), priority_order()))


def country_late_rates(fact: DataFrame) -> DataFrame:
    """Orders and unrounded late rate per warehouse country."""
    return (fact.groupBy("country").agg(A.orders().alias("total_orders"), A.late().alias("late_orders"))
            .withColumn("late_rate_pct", pct("late_orders", "total_orders"))
            .orderBy(F.col("country").asc_nulls_first()))


def carrier_monthly_late_rate(fact: DataFrame, dim_carrier: DataFrame,
                              carriers: Sequence[str] = ("CAR001", "CAR003", "CAR006")) -> DataFrame:
    """Monthly unrounded late rate of the chosen carrier ids."""
    per = (fact.filter(F.col("carrier_id").isin(list(carriers)))
           .groupBy("carrier_id", "order_year_month").agg(A.orders().alias("total_orders"), A.late_rate().alias("late_rate_pct")))
    return (per.join(F.broadcast(dim_carrier.select("carrier_id", "carrier_name")), "carrier_id", "left")
            .select("carrier_id", "carrier_name", "order_year_month", "total_orders", "late_rate_pct")
            .orderBy("carrier_id", "order_year_month"))


def warehouse_scorecard(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Per warehouse: orders, late rate, mean cost, revenue and lead time,
    beside the mean lead time over the whole fact (unrounded)."""
    per = fact.groupBy("warehouse_id").agg(
        A.orders().alias("total_orders"), A.late_rate().alias("late_rate_pct"),
        A.money_avg("shipping_cost").alias("avg_shipping_cost"), A.money_total("order_value").alias("total_revenue"),
        F.sum("lead_time_days").cast("long").alias("_lead_sum"), F.count("lead_time_days").alias("_lead_n"))
    w = _whole()
    per = per.withColumns({
        "avg_lead_time": safe_ratio("_lead_sum", "_lead_n"),
        "overall_avg_lead_time": safe_ratio(F.sum("_lead_sum").over(w), F.sum("_lead_n").over(w)),
    })
    return (per.join(F.broadcast(dim_warehouse), "warehouse_id", "left")
            .select("warehouse_id", "warehouse_name", "city", "country", "total_orders", "late_rate_pct",
                    "avg_shipping_cost", "total_revenue", "avg_lead_time", "overall_avg_lead_time")
            .orderBy("warehouse_id"))


def order_drillthrough(star, filters) -> DataFrame:
    """Order-level rows of a dashboard slice with carrier and warehouse names."""
    rows = slice_orders(star, filters)
    return (rows.join(F.broadcast(star.dim_carrier.select("carrier_id", "carrier_name")), "carrier_id", "left")
            .join(F.broadcast(star.dim_warehouse.select("warehouse_id", "warehouse_name")), "warehouse_id", "left")
            .select("order_id", "order_date", "country", "region", "carrier_name", "warehouse_name",
                    "priority_level", "delay_days", "order_value", "order_status"))


def geo_drilldown(fact: DataFrame) -> DataFrame:
    """Delivery KPIs at every level of region > country > warehouse, with
    subtotals and a grand total (level 0 to 3)."""
    per = fact.rollup("region", "country", "warehouse_id").agg(
        F.grouping_id().alias("_gid"), A.orders().alias("total_orders"), A.late().alias("late_orders"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time"), r2(A.money_total("order_value")).alias("total_revenue"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0))
    return (per.select(level.cast("int").alias("level"), "region", "country", "warehouse_id", "total_orders",
                       "late_orders", r2(pct("late_orders", "total_orders")).alias("late_rate_pct"),
                       "avg_lead_time", "total_revenue")
            .orderBy("level", F.col("region").asc_nulls_first(), F.col("country").asc_nulls_first(),
                     F.col("warehouse_id").asc_nulls_first()))


def grade_kpis(fact: DataFrame, bands: dict | None = None) -> DataFrame:
    """Five graded KPIs per carrier with orders: on-time rate, late rate,
    lead time, cost ratio and delay of late orders (unrounded values)."""
    bands = dict(config.KPI_GRADE_BANDS if bands is None else bands)
    per = fact.groupBy("carrier_id").agg(
        A.on_time_rate().alias("on_time_rate_pct"), A.late_rate().alias("late_rate_pct"),
        A.mean("lead_time_days").alias("avg_lead_time"),
        (F.lit(100.0) * A.money_avg("shipping_cost_ratio")).alias("cost_ratio_pct"),
        A.mean_when_late().alias("avg_delay_when_late"))
    kpis = ("on_time_rate_pct", "late_rate_pct", "avg_lead_time", "cost_ratio_pct", "avg_delay_when_late")
    graded = per.select("carrier_id", *[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value"),
                                                 grade(k, *bands[k]).alias("grade")).alias(k) for k in kpis])
    return (graded.select("carrier_id", F.explode(F.array(*kpis)).alias("g"))
            .select("carrier_id", "g.kpi", "g.value", "g.grade").orderBy("carrier_id", "kpi"))


# --------------------------------------------------------------------------
# Findings
# --------------------------------------------------------------------------

def late_concentration(fact: DataFrame, by: str = "carrier_id") -> DataFrame:
    """Each member's share of orders and of late orders, with the running
    share of late orders from the most late member down."""
    per = fact.groupBy(by).agg(A.orders().alias("total_orders"), A.late().alias("late_orders"))
    w = _whole()
    per = per.withColumns({"order_share_pct": pct("total_orders", F.sum("total_orders").over(w)),
                           "late_share_pct": pct("late_orders", F.sum("late_orders").over(w))})
    running = Window.orderBy(F.col("late_orders").desc(), F.col(by).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    return (per.withColumn("cumulative_late_share_pct", F.sum("late_share_pct").over(running))
            .orderBy(F.col("late_orders").desc(), F.col(by).asc_nulls_first()))


def late_rate_gap(fact: DataFrame, dim_carrier: DataFrame, by: str = "service_level") -> DataFrame:
    """Late rate per carrier attribute (known carriers) and its gap to the
    pooled rate of those orders, in points."""
    per = (_known(fact, dim_carrier, "carrier_id").groupBy("carrier_id")
           .agg(A.orders().alias("n"), A.late().alias("late"))
           .join(F.broadcast(dim_carrier), "carrier_id")
           .groupBy(by).agg(F.sum("n").cast("long").alias("total_orders"), F.sum("late").cast("long").alias("late_orders")))
    w = _whole()
    per = per.withColumn("late_rate_pct", pct("late_orders", "total_orders"))
    pooled = pct(F.sum("late_orders").over(w), F.sum("total_orders").over(w))
    return per.withColumn("gap_points", F.col("late_rate_pct") - pooled).orderBy(by)


def _edge_text(e: float) -> str:
    return str(int(e)) if float(e).is_integer() else str(e)


def cost_ratio_by_value_band(fact: DataFrame, edges: Sequence[float] = (100,)) -> DataFrame:
    """Mean shipping cost ratio (in %) per order-value band cut at ``edges``."""
    edges = sorted(edges)
    v = F.col("order_value")
    band = F.when(v < edges[0], F.lit(f"below {_edge_text(edges[0])}"))
    for lo, hi in zip(edges, edges[1:]):
        band = band.when(v < hi, F.lit(f"{_edge_text(lo)} to {_edge_text(hi)}"))
    band = band.when(v >= edges[-1], F.lit(f"{_edge_text(edges[-1])} and above"))
    order = F.when(v < edges[0], 0)
    for i, hi in enumerate(edges[1:], start=1):
        order = order.when(v < hi, i)
    order = order.otherwise(len(edges))
    return (fact.filter(v.isNotNull()).groupBy(band.alias("value_band"), order.alias("_band_no")).agg(
        A.orders().alias("total_orders"),
        (F.lit(100.0) * A.money_avg("shipping_cost_ratio")).alias("avg_cost_ratio_pct"))
        .orderBy("_band_no").drop("_band_no"))


def monthly_worst_warehouses(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` warehouses with the highest late rate in each month (ties:
    more orders, then the smaller id)."""
    per = (fact.groupBy("order_year_month", "warehouse_id")
           .agg(A.orders().alias("total_orders"), A.late_rate().alias("late_rate_pct")))
    w = Window.partitionBy("order_year_month").orderBy(
        F.col("late_rate_pct").desc(), F.col("total_orders").desc(), F.col("warehouse_id"))
    return (per.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= n)
            .select("order_year_month", "position", "warehouse_id", "total_orders", "late_rate_pct")
            .orderBy("order_year_month", "position"))


# --------------------------------------------------------------------------
# Customers, products, percentiles and calendars
# --------------------------------------------------------------------------

def kpi_by_customer_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders, customers, revenue, late rate and lead time per customer
    segment; orders of unknown customers form a NULL segment.

    The fact is reduced to one row per customer before the join, so a few
    very large accounts cost one row each, not all their orders."""
    per_customer = fact.groupBy("customer_id").agg(
        A.orders().alias("n"), A.late().alias("late"),
        F.sum(F.col("order_value").cast(MONEY)).alias("value"),
        F.sum("lead_time_days").cast("long").alias("lead_sum"), F.count("lead_time_days").alias("lead_n"))
    seg = per_customer.join(dim_customer.select("customer_id", "customer_segment"), "customer_id", "left")
    per = seg.groupBy("customer_segment").agg(
        F.sum("n").cast("long").alias("total_orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("value").alias("_value"), F.sum("late").alias("_late"),
        F.sum("lead_sum").alias("_lead_sum"), F.sum("lead_n").alias("_lead_n"))
    return (per.select("customer_segment", "total_orders", "customers",
                       r2(F.col("_value").cast("double")).alias("total_revenue"),
                       r2(pct("_late", "total_orders")).alias("late_rate_pct"),
                       r2(safe_ratio("_lead_sum", "_lead_n")).alias("avg_lead_time"))
            .orderBy(F.col("customer_segment").asc_nulls_first()))


def product_delivery_performance(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Per product over clean lines: lines, units, line revenue, orders and
    the share of those orders delivered late.

    Lines are first reduced per (product, order), a fine-grained key, so a
    product on a tenth of all lines is combined map-side and never lands
    whole in one task before its final, already reduced, aggregate."""
    late = fact.select("order_id", "is_late")
    per_order = (lines.join(late, "order_id", "inner").groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").cast("long").alias("qty"),
        F.sum(F.col("line_total").cast(MONEY)).alias("value"), F.max("is_late").alias("late")))
    per = per_order.groupBy("product_id").agg(
        F.sum("n").cast("long").alias("total_lines"), F.sum("qty").cast("long").alias("total_quantity"),
        F.sum("value").alias("_value"), F.count(F.lit(1)).alias("orders"),
        F.sum("late").cast("long").alias("late_orders"))
    return (per.select("product_id", "total_lines", "total_quantity",
                       r2(F.col("_value").cast("double")).alias("line_revenue"), "orders", "late_orders",
                       r2(pct("late_orders", "orders")).alias("late_rate_pct"))
            .orderBy("product_id"))


def lead_time_percentiles_by_carrier(fact: DataFrame) -> DataFrame:
    """Exact, linearly interpolated median, 90th and 95th percentile of lead
    time per carrier (see :func:`exact_quantiles`)."""
    per = fact.groupBy("carrier_id").agg(A.orders().alias("total_orders")).alias("o")
    q = exact_quantiles(fact, "lead_time_days", [0.5, 0.9, 0.95], by=["carrier_id"]).alias("q")
    return (per.join(q, F.col("o.carrier_id").eqNullSafe(F.col("q.carrier_id")), "left")
            .select(F.col("o.carrier_id").alias("carrier_id"), "total_orders", F.col("q0").alias("p50"),
                    F.col("q1").alias("p90"), F.col("q2").alias("p95"))
            .orderBy("carrier_id"))


def carrier_monthly_scorecard(fact: DataFrame) -> DataFrame:
    """Per carrier and month: orders, late rate, mean cost and revenue, with
    growth against the carrier's previous calendar month and a status."""
    per = fact.groupBy("carrier_id", "order_year", "order_month", "order_year_month").agg(
        A.orders().alias("total_orders"), A.late_rate().alias("_rate"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"),
        r2(A.money_total("order_value")).alias("total_revenue"))
    idx = F.col("order_year") * 12 + F.col("order_month") - 1
    w = Window.partitionBy("carrier_id").orderBy(idx).rangeBetween(-1, -1)
    per = per.withColumn("previous_orders", F.coalesce(F.sum("total_orders").over(w), F.lit(0)).cast("long"))
    return (per.select("carrier_id", "order_year_month", "total_orders", r2("_rate").alias("late_rate_pct"),
                       "avg_shipping_cost", "total_revenue", "previous_orders",
                       r2(growth_pct("total_orders", "previous_orders")).alias("mom_orders_growth_pct"),
                       late_rate_status("_rate").alias("late_rate_status"))
            .orderBy("carrier_id", "order_year_month"))


def late_rate_by_weekday(fact: DataFrame) -> DataFrame:
    """Orders and late rate by the weekday of the order (0 = Monday)."""
    dow = F.weekday("order_date").cast("int")
    per = fact.groupBy(dow.alias("day_of_week")).agg(A.orders().alias("total_orders"), A.late().alias("late_orders"))
    name = F.date_format(F.date_add(F.to_date(F.lit("2024-01-01")), F.col("day_of_week")), "EEEE")
    return (per.select("day_of_week", name.alias("day_name"), (F.col("day_of_week") >= 5).alias("is_weekend"),
                       "total_orders", "late_orders", r2(pct("late_orders", "total_orders")).alias("late_rate_pct"))
            .orderBy("day_of_week"))


def orders_without_lines(orders: DataFrame, lines: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Clean orders without a clean line, with the number of distinct raw
    line ids they had (0 when none)."""
    bare = orders.join(lines.select("order_id"), "order_id", "left_anti")
    raw = (raw_lines.select("order_id", "order_line_id").join(bare.select("order_id"), "order_id", "left_semi")
           .groupBy("order_id").agg(F.count_distinct("order_line_id").alias("raw_lines")))
    return (bare.join(raw, "order_id", "left")
            .select("order_id", "order_date", "order_status", "order_value",
                    F.coalesce("raw_lines", F.lit(0).cast("long")).alias("raw_lines"))
            .orderBy("order_id"))


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct customers per
    month (relative standard deviation ``rsd``)."""
    return (fact.groupBy("order_year_month").agg(
        A.orders().alias("total_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))
        .orderBy("order_year_month"))


def approx_delay_quantiles_by_carrier(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the delay of late
    orders per carrier; each value is an observed delay and its rank error
    is at most 1 / ``accuracy`` of the group's count."""
    per = (fact.filter(F.col("is_late") == 1).groupBy("carrier_id").agg(
        A.orders().alias("late_orders"),
        F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return (per.select("carrier_id", "late_orders", F.col("_q")[0].cast("int").alias("p50"),
                       F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))
            .orderBy("carrier_id"))


def carrier_summary(fact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Tooltip text per known carrier with orders, and for all orders."""
    def text(name_col):
        return F.concat(
            F.lit("Carrier: "), name_col, F.lit("\nLate Rate: "), one_decimal_text(F.col("_rate")),
            F.lit("%\nAvg Lead Time: "), one_decimal_text(F.col("_lead")), F.lit(" days"))
    per = (_known(fact, dim_carrier, "carrier_id").groupBy("carrier_id")
           .agg(A.late_rate().alias("_rate"), A.mean("lead_time_days").alias("_lead"))
           .join(F.broadcast(dim_carrier.select("carrier_id", "carrier_name")), "carrier_id"))
    rows = per.select(F.col("carrier_id").alias("scope"), F.col("carrier_name").alias("name"),
                      text(F.col("carrier_name")).alias("summary"))
    total = (fact.agg(A.late_rate().alias("_rate"), A.mean("lead_time_days").alias("_lead"))
             .select(F.lit("ALL").alias("scope"), F.lit("All").alias("name"), text(F.lit("All")).alias("summary")))
    return rows.unionByName(total).orderBy("scope")


def revenue_by_region_formatted(fact: DataFrame) -> DataFrame:
    """Unrounded revenue per region with its short display text."""
    per = fact.groupBy("region").agg(A.money_total("order_value").alias("total_revenue"))
    return (per.select("region", "total_revenue", revenue_text("total_revenue").alias("revenue_text"))
            .orderBy(F.col("region").asc_nulls_first()))


def warehouse_carrier_late_matrix(fact: DataFrame, dim_warehouse: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Late rate per (warehouse, carrier) pair of known warehouses and
    carriers, with the pair's gap to its warehouse's pooled late rate, in
    points: which carrier does worst out of which hub.  The fact is reduced
    to one row per pair before the names are joined."""
    pairs = (_known(_known(fact, dim_warehouse, "warehouse_id"), dim_carrier, "carrier_id")
             .groupBy("warehouse_id", "carrier_id").agg(A.orders().alias("total_orders"), A.late().alias("late_orders")))
    in_wh = Window.partitionBy("warehouse_id")
    pairs = pairs.withColumns({
        "late_rate_pct": pct("late_orders", "total_orders"),
        "warehouse_late_rate_pct": pct(F.sum("late_orders").over(in_wh), F.sum("total_orders").over(in_wh)),
    }).withColumn("gap_points", F.col("late_rate_pct") - F.col("warehouse_late_rate_pct"))
    return (pairs.join(F.broadcast(dim_warehouse.select("warehouse_id", "warehouse_name")), "warehouse_id")
            .join(F.broadcast(dim_carrier.select("carrier_id", "carrier_name")), "carrier_id")
            .select("warehouse_id", "warehouse_name", "carrier_id", "carrier_name", "total_orders", "late_orders",
                    "late_rate_pct", "warehouse_late_rate_pct", "gap_points")
            .orderBy("warehouse_id", "carrier_id"))
