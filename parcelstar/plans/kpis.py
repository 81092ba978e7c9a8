"""The seven KPI tables of the KPI job and the best/worst carrier report.

Every table is one ``groupBy().agg()`` over the order-grain fact: Spark
aggregates partially on each task, shuffles one row per group and task,
and finishes the few result rows.  Shares and ranks are windows over those
result rows only (a few dozen carriers, warehouses or months), never over
fact rows, and dimension attributes are joined after aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar import config
from parcelstar.functions import aggregates as A
from parcelstar.functions.numeric import MONEY, growth_pct, pct, r2, r4
from parcelstar.functions.ranking import average_rank


def _total_over_rows(c: str):
    """Exact sum of an amount column over all result rows."""
    return F.sum(F.col(c).cast(MONEY)).over(Window.partitionBy()).cast("double")


def kpi_global(fact: DataFrame) -> DataFrame:
    """One row of headline KPIs over all orders, every status included."""
    return fact.agg(
        A.orders().alias("total_orders"),
        F.count_if(F.col("order_status") == "Delivered").alias("total_delivered"),
        r2(A.money_total("order_value")).alias("total_revenue"),
        r2(A.money_total("shipping_cost")).alias("total_shipping_cost"),
        r2(A.money_avg("order_value")).alias("avg_order_value"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time_days"),
        r2(A.mean("delay_days")).alias("avg_delay_days"),
        r2(A.on_time_rate()).alias("on_time_delivery_rate_pct"),
        A.late().alias("late_orders_count"),
        r2(A.late_rate()).alias("late_orders_pct"),
        F.coalesce(r2(A.mean_when_late()), F.lit(0.0)).alias("avg_delay_when_late_days"),
        r4(A.money_avg("shipping_cost_ratio")).alias("avg_shipping_cost_ratio"),
        A.items_or_zero().alias("total_items_shipped"),
    )


def kpi_by_carrier(fact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Per carrier: volumes, money, delivery KPIs, revenue share and the
    average-tie ranks by volume (desc) and by rounded late rate (asc)."""
    per = fact.groupBy("carrier_id").agg(
        A.orders().alias("total_orders"),
        r2(A.money_total("order_value")).alias("total_revenue"),
        r2(A.money_total("shipping_cost")).alias("total_shipping_cost"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time"),
        r2(A.mean("delay_days")).alias("avg_delay"),
        A.late().alias("late_orders"),
        A.items_or_zero().alias("total_items"),
    )
    per = per.withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))
    per = per.withColumn("revenue_share_pct", r2(pct("total_revenue", _total_over_rows("total_revenue"))))
    per = per.withColumns({
        "rank_by_volume": average_rank("total_orders", ascending=False),
        "rank_by_laterate": average_rank("late_rate_pct", ascending=True),
    })
    out = per.join(F.broadcast(dim_carrier), "carrier_id", "left")
    return out.select(
        "carrier_id", "total_orders", "total_revenue", "total_shipping_cost", "avg_shipping_cost",
        "avg_lead_time", "avg_delay", "late_orders", "total_items", "late_rate_pct", "revenue_share_pct",
        "rank_by_volume", "rank_by_laterate", "carrier_name", "carrier_type", "service_level",
    ).orderBy(F.col("total_orders").desc(), F.col("carrier_id"))


def kpi_by_warehouse(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Per shipping warehouse with orders: KPIs and its attributes."""
    per = fact.groupBy("warehouse_id").agg(
        A.orders().alias("total_orders"),
        r2(A.money_total("order_value")).alias("total_revenue"),
        A.money_total("shipping_cost").alias("total_shipping_cost"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time"),
        r2(A.mean("delay_days")).alias("avg_delay"),
        A.late().alias("late_orders"),
        A.items_or_zero().alias("total_items"),
    ).withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))
    out = per.join(F.broadcast(dim_warehouse), "warehouse_id", "left")
    return out.select(
        "warehouse_id", "total_orders", "total_revenue", "total_shipping_cost", "avg_shipping_cost",
        "avg_lead_time", "avg_delay", "late_orders", "total_items", "late_rate_pct",
        "warehouse_name", "city", "region", "country",
    ).orderBy(F.col("total_orders").desc(), F.col("warehouse_id"))


def kpi_by_region(fact: DataFrame) -> DataFrame:
    """Per (region, country) of the shipping warehouse; orders with a
    missing region or country are left out, shares included."""
    per = (fact.filter(F.col("region").isNotNull() & F.col("country").isNotNull())
           .groupBy("region", "country").agg(
               A.orders().alias("total_orders"),
               r2(A.money_total("order_value")).alias("total_revenue"),
               r2(A.mean("lead_time_days")).alias("avg_lead_time"),
               r2(A.mean("delay_days")).alias("avg_delay"),
               A.late().alias("late_orders"),
               r2(A.money_avg("shipping_cost")).alias("avg_shipping"),
           ))
    per = per.withColumns({
        "late_rate_pct": r2(pct("late_orders", "total_orders")),
        "revenue_share_pct": r2(pct("total_revenue", _total_over_rows("total_revenue"))),
    })
    return per.orderBy(F.col("total_orders").desc(), "region", "country")


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """The monthly aggregate shared by the monthly KPI table and views."""
    return fact.groupBy("order_year", "order_month", "order_year_month").agg(
        A.orders().alias("total_orders"),
        r2(A.money_total("order_value")).alias("total_revenue"),
        r2(A.money_total("shipping_cost")).alias("total_shipping"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time"),
        r2(A.mean("delay_days")).alias("avg_delay"),
        A.late().alias("late_orders"),
        A.items().alias("total_items"),
    ).withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))


def kpi_monthly_trends(fact: DataFrame) -> DataFrame:
    """Per order month present: KPIs and growth against the previous row
    (the previous observed month), on orders and on rounded revenue."""
    w = Window.orderBy("order_year", "order_month")
    per = monthly_kpis(fact).withColumn("total_items", F.coalesce("total_items", F.lit(0).cast("long")))
    per = per.withColumns({
        "mom_orders_growth": r2(growth_pct("total_orders", F.lag("total_orders").over(w))),
        "mom_revenue_growth": r2(growth_pct("total_revenue", F.lag("total_revenue").over(w))),
    })
    return per.select(
        "order_year", "order_month", "order_year_month", "total_orders", "total_revenue", "total_shipping",
        "avg_lead_time", "avg_delay", "late_orders", "total_items", "late_rate_pct",
        "mom_orders_growth", "mom_revenue_growth",
    ).orderBy("order_year", "order_month")


def priority_order(c: str = "priority_level"):
    """Sort key: Standard, High, Critical, then anything else."""
    levels = F.array(*[F.lit(p) for p in config.PRIORITY_LEVELS])
    pos = F.array_position(levels, F.col(c))
    return F.when(pos == 0, F.lit(len(config.PRIORITY_LEVELS) + 1)).otherwise(pos)


def _group_kpis(df: DataFrame, by: str) -> DataFrame:
    return df.groupBy(by).agg(
        A.orders().alias("total_orders"),
        r2(A.money_total("order_value")).alias("total_revenue"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time"),
        r2(A.mean("delay_days")).alias("avg_delay"),
        A.late().alias("late_orders"),
        A.money_avg("shipping_cost").alias("avg_shipping"),
    ).withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))


def kpi_by_priority(fact: DataFrame) -> DataFrame:
    """Per priority level, in priority order, with its share of orders."""
    per = _group_kpis(fact, "priority_level")
    per = per.withColumn("share_pct", r2(pct("total_orders", F.sum("total_orders").over(Window.partitionBy()))))
    return per.orderBy(priority_order(), "priority_level")


def kpi_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per main-product category; orders without a known main product are
    left out.  Highest late rate first.

    Orders are added up by product before the join, which then sees one row a
    product, however many orders it is in."""
    amounts, days = ("order_value", "shipping_cost"), ("lead_time_days", "delay_days")
    sums = {c: F.sum(F.col(c).cast(MONEY)) for c in amounts} | {c: F.sum(F.col(c).cast("long")) for c in days}
    counts = {f"n_{c}": F.count(c) for c in sums}
    per = fact.where(F.col("main_product_id").isNotNull()).groupBy("main_product_id").agg(
        A.orders().alias("n"), A.late().alias("late"), *(f.alias(c) for c, f in (sums | counts).items()))
    category = dim_product.select(F.col("product_id").alias("main_product_id"), F.col("category").alias("main_category"))
    total = lambda c: F.sum(c).cast("double")
    mean = lambda c: F.try_divide(total(c), total(f"n_{c}"))
    return (per.join(category, "main_product_id").where(F.col("main_category").isNotNull()).groupBy("main_category").agg(
        F.sum("n").alias("total_orders"), r2(total("order_value")).alias("total_revenue"), r2(mean("lead_time_days")).alias("avg_lead_time"),
        r2(mean("delay_days")).alias("avg_delay"), F.sum("late").alias("late_orders"), mean("shipping_cost").alias("avg_shipping"))
        .withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))
        .orderBy(F.col("late_rate_pct").desc(), "main_category"))


def top_worst_carriers(carrier_kpis: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` carriers with the lowest and the ``n`` with the highest
    rounded late rate; ties go to more orders, then the smaller id."""
    base = carrier_kpis.select("carrier_id", "carrier_name", "late_rate_pct", "total_orders")
    sides = []
    for side, rate in (("top", F.col("late_rate_pct").asc()), ("worst", F.col("late_rate_pct").desc())):
        w = Window.orderBy(rate, F.col("total_orders").desc(), F.col("carrier_id"))
        sides.append(base.withColumn("position", F.row_number().over(w).cast("int"))
                     .filter(F.col("position") <= n).withColumn("side", F.lit(side)))
    return (sides[0].unionByName(sides[1])
            .select("side", "position", "carrier_id", "carrier_name", "late_rate_pct", "total_orders")
            .orderBy(F.col("side").desc(), "position"))


KPI_TABLES = (
    "kpi_global", "kpi_by_carrier", "kpi_by_warehouse", "kpi_by_region",
    "kpi_monthly_trends", "kpi_by_priority", "kpi_by_category",
)


def kpi_tables(star) -> dict[str, DataFrame]:
    """The seven KPI tables of a star schema, by name."""
    fact = star.fact
    return {
        "kpi_global": kpi_global(fact),
        "kpi_by_carrier": kpi_by_carrier(fact, star.dim_carrier),
        "kpi_by_warehouse": kpi_by_warehouse(fact, star.dim_warehouse),
        "kpi_by_region": kpi_by_region(fact),
        "kpi_monthly_trends": kpi_monthly_trends(fact),
        "kpi_by_priority": kpi_by_priority(fact),
        "kpi_by_category": kpi_by_category(fact, star.dim_product),
    }
