"""The analysis queries: monthly, delay, carrier, warehouse, geography and
cost questions asked of the star schema.

Limits and thresholds are keyword arguments.  Top-k queries always break
ties on the key so that the answer is deterministic, and are planned by
Spark as a bounded per-task top-k (``TakeOrderedAndProject``) rather than a
full sort.  Queries over carrier or warehouse attributes aggregate the fact
first and join the small dimension afterwards, so the join touches one row
per carrier or warehouse instead of one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions import aggregates as A
from parcelstar.functions.numeric import MONEY, pct, r2, r4, round_half_even, safe_ratio
from parcelstar.plans.views import v_kpi_by_carrier, v_kpi_monthly


def monthly_overview(fact: DataFrame) -> DataFrame:
    """Monthly orders, revenue, late rate and lead time."""
    return (v_kpi_monthly(fact)
            .select("order_year_month", "total_orders", "total_revenue", "late_rate_pct", "avg_lead_time_days")
            .orderBy("order_year_month"))


def status_breakdown(fact: DataFrame) -> DataFrame:
    """Orders, share of orders and revenue per order status."""
    per = fact.groupBy("order_status").agg(
        A.orders().alias("nb_orders"), r2(A.money_total("order_value")).alias("total_revenue"))
    per = per.withColumn("share_pct", r2(pct("nb_orders", F.sum("nb_orders").over(Window.partitionBy()))))
    return (per.select("order_status", "nb_orders", "share_pct", "total_revenue")
            .orderBy(F.col("nb_orders").desc(), "order_status"))


def most_delayed_orders(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` late orders with the longest delay (ties: smaller id)."""
    return (fact.filter(F.col("is_late") == 1)
            .select("order_id", "order_date", "expected_delivery_date", "actual_delivery_date",
                    "delay_days", "region", "country", "priority_level", "order_value")
            .orderBy(F.col("delay_days").desc(), "order_id").limit(n))


def rolling_late_rate(fact: DataFrame, window: int = 3) -> DataFrame:
    """Monthly late rate and the mean of the rounded rates of this and up to
    ``window - 1`` preceding observed months."""
    w = Window.orderBy("order_year_month").rowsBetween(-(window - 1), 0)
    return (v_kpi_monthly(fact)
            .select("order_year_month", "total_orders", "late_orders", "late_rate_pct")
            .withColumn("rolling_3m_late_rate", r2(F.avg("late_rate_pct").over(w)))
            .orderBy("order_year_month"))


def quarterly_delays(fact: DataFrame) -> DataFrame:
    """Orders, late orders, late rate and mean delay of late orders per quarter."""
    return (fact.groupBy("order_year", "order_quarter").agg(
        A.orders().alias("total_orders"), A.late().alias("late_orders"),
        r2(A.mean_when_late()).alias("avg_delay_when_late"))
        .withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))
        .select("order_year", "order_quarter", "total_orders", "late_orders", "late_rate_pct", "avg_delay_when_late")
        .orderBy("order_year", "order_quarter"))


def late_orders_by_priority(fact: DataFrame) -> DataFrame:
    """For late orders: count, mean and max delay and revenue at risk per priority."""
    return (fact.filter(F.col("is_late") == 1).groupBy("priority_level").agg(
        A.orders().alias("late_orders"),
        r2(A.mean("delay_days")).alias("avg_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        r2(A.money_total("order_value")).alias("revenue_at_risk"))
        .orderBy(F.col("avg_delay_days").desc(), "priority_level"))


def best_carriers(fact: DataFrame, dim_carrier: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` carriers with the lowest late rate (ties: smaller id)."""
    return (v_kpi_by_carrier(fact, dim_carrier)
            .select("carrier_id", "carrier_name", "late_rate_pct", "avg_lead_time_days", "total_orders")
            .orderBy("late_rate_pct", "carrier_id").limit(n))


def worst_carriers(fact: DataFrame, dim_carrier: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` carriers with the highest late rate (ties: smaller id)."""
    return (v_kpi_by_carrier(fact, dim_carrier)
            .select("carrier_id", "carrier_name", "late_rate_pct", "avg_delay_when_late", "total_orders")
            .orderBy(F.col("late_rate_pct").desc(), "carrier_id").limit(n))


def _partial_by_key(fact: DataFrame, key: str) -> DataFrame:
    """Exact, re-aggregatable partial sums per dimension key: they can be
    joined to a dimension and summed again under any attribute grouping."""
    return fact.groupBy(key).agg(
        A.orders().alias("n"),
        A.late().alias("late"),
        A.on_time().alias("on_time"),
        F.sum(F.col("shipping_cost").cast(MONEY)).alias("cost_sum"),
        F.count("shipping_cost").alias("cost_n"),
        F.sum(F.col("order_value").cast(MONEY)).alias("value_sum"),
        F.sum("lead_time_days").cast("long").alias("lead_sum"),
        F.count("lead_time_days").alias("lead_n"),
        F.sum("delay_days").cast("long").alias("delay_sum"),
        F.count("delay_days").alias("delay_n"),
        A.items().alias("items"),
    )


def _merged(cols):
    """Re-aggregate the partial sums of :func:`_partial_by_key`."""
    return [
        F.sum("n").alias("n"), F.sum("late").alias("late"), F.sum("on_time").alias("on_time"),
        F.sum("cost_sum").alias("cost_sum"), F.sum("cost_n").alias("cost_n"),
        F.sum("value_sum").alias("value_sum"),
        F.sum("lead_sum").alias("lead_sum"), F.sum("lead_n").alias("lead_n"),
        F.sum("delay_sum").alias("delay_sum"), F.sum("delay_n").alias("delay_n"),
        F.sum("items").alias("items"),
    ] + list(cols)


def _mean(s: str, n: str):
    return safe_ratio(F.col(s).cast("double"), F.col(n))


def carrier_cost_efficiency(fact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Per carrier name and type (known carriers only): mean cost, lead
    time, late rate and the mean cost per point of rounded on-time rate."""
    per = (_partial_by_key(fact, "carrier_id").join(F.broadcast(dim_carrier), "carrier_id", "inner")
           .groupBy("carrier_name", "carrier_type").agg(*_merged([])))
    on_time_pct = r2(pct("on_time", "n"))
    return (per.select(
        "carrier_name", "carrier_type",
        r2(_mean("cost_sum", "cost_n")).alias("avg_shipping_cost"),
        r2(_mean("lead_sum", "lead_n")).alias("avg_lead_time_days"),
        r2(pct("late", "n")).alias("late_rate_pct"),
        r4(safe_ratio(_mean("cost_sum", "cost_n"), F.nullif(on_time_pct, F.lit(0.0)))).alias("cost_per_pct_on_time"))
        .orderBy("late_rate_pct", "carrier_name", "carrier_type"))


def carrier_service_matrix(fact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Orders, mean cost, lead time and late rate per carrier type and
    service level (known carriers only)."""
    per = (_partial_by_key(fact, "carrier_id").join(F.broadcast(dim_carrier), "carrier_id", "inner")
           .groupBy("carrier_type", "service_level").agg(*_merged([])))
    return (per.select(
        "carrier_type", "service_level", F.col("n").alias("total_orders"),
        r2(_mean("cost_sum", "cost_n")).alias("avg_shipping_cost"),
        r2(_mean("lead_sum", "lead_n")).alias("avg_lead_time"),
        r2(pct("late", "n")).alias("late_rate_pct"))
        .orderBy("carrier_type", "service_level"))


def worst_warehouses(fact: DataFrame, dim_warehouse: DataFrame, min_orders: int = 100) -> DataFrame:
    """Warehouses (by name, city, country) with more than ``min_orders``
    orders, highest late rate first."""
    per = (_partial_by_key(fact, "warehouse_id").join(F.broadcast(dim_warehouse), "warehouse_id", "inner")
           .groupBy("warehouse_name", "city", "country").agg(*_merged([])))
    return (per.filter(F.col("n") > min_orders).select(
        "warehouse_name", "city", "country", F.col("n").alias("total_orders"),
        r2(pct("late", "n")).alias("late_rate_pct"),
        r2(_mean("delay_sum", "delay_n")).alias("avg_delay_days"))
        .orderBy(F.col("late_rate_pct").desc(), "warehouse_name", "city", "country"))


def warehouse_monthly_load(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Orders and items shipped per warehouse name and month; warehouses
    sharing a name are added together."""
    per = (fact.groupBy("warehouse_id", "order_year_month").agg(A.orders().alias("n"), A.items().alias("items"))
           .join(F.broadcast(dim_warehouse.select("warehouse_id", "warehouse_name")), "warehouse_id", "inner")
           .groupBy("warehouse_name", "order_year_month")
           .agg(F.sum("n").alias("total_orders"), F.sum("items").cast("long").alias("total_items_shipped")))
    return per.orderBy("order_year_month", "warehouse_name")


def region_comparison(fact: DataFrame) -> DataFrame:
    """Orders, lead time, cost, late rate and revenue per region."""
    return (fact.groupBy("region").agg(
        A.orders().alias("total_orders"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time_days"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"),
        A.late().alias("_late"),
        r2(A.money_total("order_value")).alias("total_revenue"))
        .withColumn("late_rate_pct", r2(pct("_late", "total_orders")))
        .select("region", "total_orders", "avg_lead_time_days", "avg_shipping_cost", "late_rate_pct", "total_revenue")
        .orderBy(F.col("late_rate_pct").desc(), F.col("region").asc_nulls_first()))


def slowest_countries(fact: DataFrame, min_orders: int = 50, n: int = 15) -> DataFrame:
    """The ``n`` (country, region) groups with more than ``min_orders``
    orders and the longest mean lead time (one decimal)."""
    return (fact.groupBy("country", "region").agg(
        A.orders().alias("total_orders"),
        round_half_even(A.mean("lead_time_days"), 1).alias("avg_lead_time_days"),
        round_half_even(A.mean("delay_days"), 1).alias("avg_delay_days"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"))
        .filter(F.col("total_orders") > min_orders)
        .orderBy(F.col("avg_lead_time_days").desc(), F.col("country").asc_nulls_first(),
                 F.col("region").asc_nulls_first())
        .limit(n))


def shipping_ratio_by_region(fact: DataFrame) -> DataFrame:
    """Shipping cost relative to order value per region, as the mean of the
    order ratios and as the ratio of the sums."""
    per = fact.groupBy("region").agg(
        A.money_avg("shipping_cost_ratio").alias("_mean_ratio"),
        F.sum(F.col("shipping_cost").cast(MONEY)).alias("_cost"),
        F.sum(F.col("order_value").cast(MONEY)).alias("_value"))
    return (per.select(
        "region",
        r2(F.lit(100.0) * F.col("_mean_ratio")).alias("avg_shipping_ratio_pct"),
        r2(F.col("_cost").cast("double")).alias("total_shipping_cost"),
        r2(F.col("_value").cast("double")).alias("total_order_value"),
        r2(pct("_cost", "_value")).alias("actual_ratio_pct"))
        .orderBy(F.col("actual_ratio_pct").desc_nulls_last(), F.col("region").asc_nulls_first()))


def monthly_revenue_vs_shipping(fact: DataFrame) -> DataFrame:
    """Monthly revenue, shipping cost and their ratio of sums."""
    per = fact.groupBy("order_year_month").agg(
        F.sum(F.col("shipping_cost").cast(MONEY)).alias("_cost"),
        F.sum(F.col("order_value").cast(MONEY)).alias("_value"))
    return (per.select(
        "order_year_month",
        r2(F.col("_value").cast("double")).alias("total_revenue"),
        r2(F.col("_cost").cast("double")).alias("total_shipping_cost"),
        r2(pct("_cost", "_value")).alias("shipping_ratio_pct"))
        .orderBy("order_year_month"))


def revenue_at_risk(fact: DataFrame) -> DataFrame:
    """Revenue of late orders and its share of revenue per priority level."""
    per = fact.groupBy("priority_level").agg(
        F.sum(F.when(F.col("is_late") == 1, F.col("order_value").cast(MONEY))).alias("_late"),
        F.sum(F.col("order_value").cast(MONEY)).alias("_total"))
    late = F.coalesce(F.col("_late"), F.lit(0).cast(MONEY))
    return (per.select(
        "priority_level",
        r2(late.cast("double")).alias("late_revenue"),
        r2(F.col("_total").cast("double")).alias("total_revenue"),
        r2(pct(late, "_total")).alias("late_revenue_pct"))
        .orderBy(F.col("late_revenue").desc(), "priority_level"))
