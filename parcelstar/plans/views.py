"""The eight named SQL views over the star schema, and their registration.

The views are DataFrames registered as temporary views, so they can be
queried by name with ``spark.sql`` and still go through Catalyst with the
tables they read.  Unlike the KPI tables, the views keep NULL group keys as
groups of their own.  Totals over the whole fact (for shares) are windows
over the aggregated rows, which saves a second scan of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.functions import aggregates as A
from parcelstar.functions.labels import delay_bucket
from parcelstar.functions.numeric import MONEY, pct, r2
from parcelstar.operators.model import with_main_product

VIEW_NAMES = (
    "v_kpi_global", "v_kpi_by_carrier", "v_kpi_by_warehouse", "v_kpi_by_region",
    "v_kpi_monthly", "v_kpi_by_priority", "v_delay_distribution", "v_order_detail",
)


def _share_of_total(c: str):
    """100 x this row's exact sum / the exact sum over all rows."""
    total = F.sum(F.col(c)).over(Window.partitionBy())
    return pct(F.col(c), total)


def v_kpi_global(fact: DataFrame) -> DataFrame:
    """Headline KPIs; the mean delay of late orders is NULL when none is late."""
    return fact.agg(
        A.orders().alias("total_orders"),
        F.count_if(F.col("order_status") == "Delivered").alias("total_delivered"),
        r2(A.money_total("order_value")).alias("total_revenue"),
        r2(A.money_total("shipping_cost")).alias("total_shipping_cost"),
        r2(A.money_avg("order_value")).alias("avg_order_value"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time_days"),
        r2(A.mean("delay_days")).alias("avg_delay_days"),
        r2(A.on_time_rate()).alias("on_time_rate_pct"),
        A.late().alias("late_orders_count"),
        r2(A.late_rate()).alias("late_rate_pct"),
        r2(A.mean_when_late()).alias("avg_delay_when_late_days"),
        A.items().alias("total_items_shipped"),
    )


def v_kpi_by_carrier(fact: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Per carrier with attributes; revenue share from unrounded sums."""
    per = fact.groupBy("carrier_id").agg(
        A.orders().alias("total_orders"),
        F.sum(F.col("order_value").cast(MONEY)).alias("_revenue"),
        r2(A.money_total("shipping_cost")).alias("total_shipping_cost"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time_days"),
        r2(A.mean("delay_days")).alias("avg_delay_days"),
        A.late().alias("late_orders"),
        r2(A.mean_when_late()).alias("avg_delay_when_late"),
        A.items().alias("total_items"),
    )
    per = per.withColumns({
        "total_revenue": r2(F.col("_revenue").cast("double")),
        "late_rate_pct": r2(pct("late_orders", "total_orders")),
        "revenue_share_pct": r2(_share_of_total("_revenue")),
    })
    out = per.join(F.broadcast(dim_carrier), "carrier_id", "left")
    return out.select(
        "carrier_id", "carrier_name", "carrier_type", "service_level", "total_orders", "total_revenue",
        "total_shipping_cost", "avg_shipping_cost", "avg_lead_time_days", "avg_delay_days", "late_orders",
        "late_rate_pct", "avg_delay_when_late", "total_items", "revenue_share_pct",
    ).orderBy("late_rate_pct", "carrier_id")


def v_kpi_by_warehouse(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Per warehouse with orders and its attributes, busiest first."""
    per = fact.groupBy("warehouse_id").agg(
        A.orders().alias("total_orders"),
        r2(A.money_total("order_value")).alias("total_revenue"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time_days"),
        r2(A.mean("delay_days")).alias("avg_delay_days"),
        A.late().alias("late_orders"),
        A.items().alias("total_items_shipped"),
    ).withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))
    out = per.join(F.broadcast(dim_warehouse), "warehouse_id", "left")
    return out.select(
        "warehouse_id", "warehouse_name", "city", "region", "country", "total_orders", "total_revenue",
        "avg_shipping_cost", "avg_lead_time_days", "avg_delay_days", "late_orders", "late_rate_pct",
        "total_items_shipped",
    ).orderBy(F.col("total_orders").desc(), "warehouse_id")


def v_kpi_by_region(fact: DataFrame) -> DataFrame:
    """Per (region, country); NULLs form groups of their own."""
    per = fact.groupBy("region", "country").agg(
        A.orders().alias("total_orders"),
        F.sum(F.col("order_value").cast(MONEY)).alias("_revenue"),
        r2(A.money_avg("shipping_cost")).alias("avg_shipping_cost"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time_days"),
        r2(A.mean("delay_days")).alias("avg_delay_days"),
        A.late().alias("late_orders"),
    )
    per = per.withColumns({
        "total_revenue": r2(F.col("_revenue").cast("double")),
        "late_rate_pct": r2(pct("late_orders", "total_orders")),
        "revenue_share_pct": r2(_share_of_total("_revenue")),
    })
    return per.select(
        "region", "country", "total_orders", "total_revenue", "avg_shipping_cost", "avg_lead_time_days",
        "avg_delay_days", "late_orders", "late_rate_pct", "revenue_share_pct",
    ).orderBy(F.col("total_orders").desc(), "region", "country")


def v_kpi_monthly(fact: DataFrame) -> DataFrame:
    """Per order month present, in month order."""
    per = fact.groupBy("order_year", "order_month", "order_year_month").agg(
        A.orders().alias("total_orders"),
        r2(A.money_total("order_value")).alias("total_revenue"),
        r2(A.money_total("shipping_cost")).alias("total_shipping_cost"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time_days"),
        r2(A.mean("delay_days")).alias("avg_delay_days"),
        A.late().alias("late_orders"),
        A.items().alias("total_items"),
    ).withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))
    return per.select(
        "order_year", "order_month", "order_year_month", "total_orders", "total_revenue",
        "total_shipping_cost", "avg_lead_time_days", "avg_delay_days", "late_orders", "late_rate_pct",
        "total_items",
    ).orderBy("order_year", "order_month")


def v_kpi_by_priority(fact: DataFrame) -> DataFrame:
    """Per priority level with its share of all orders."""
    per = fact.groupBy("priority_level").agg(
        A.orders().alias("total_orders"),
        r2(A.money_total("order_value")).alias("total_revenue"),
        r2(A.mean("lead_time_days")).alias("avg_lead_time_days"),
        r2(A.mean("delay_days")).alias("avg_delay_days"),
        A.late().alias("late_orders"),
    )
    return per.withColumns({
        "late_rate_pct": r2(pct("late_orders", "total_orders")),
        "share_pct": r2(_share_of_total("total_orders")),
    })


def v_delay_distribution(fact: DataFrame) -> DataFrame:
    """Late orders per delay bucket with the bucket's share of late orders,
    ordered by the smallest delay in the bucket."""
    per = (fact.filter(F.col("is_late") == 1)
           .groupBy(delay_bucket("delay_days").alias("delay_bucket"))
           .agg(A.orders().alias("order_count"), F.min("delay_days").alias("_min_delay")))
    return (per.withColumn("pct_of_late_orders", r2(_share_of_total("order_count")))
            .orderBy("_min_delay").drop("_min_delay"))


def v_order_detail(fact: DataFrame, dim_carrier: DataFrame, dim_warehouse: DataFrame,
                   dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One wide row per order for dashboards.

    Carrier, warehouse and calendar are broadcast (a few dozen rows, and one
    row per day).  Customers grow with the data, so that join is left to the
    planner, which broadcasts it only while adaptive execution measures it
    small; main products are joined as :func:`with_main_product` tells.
    """
    wh = dim_warehouse.select(
        "warehouse_id", "warehouse_name", F.col("city").alias("warehouse_city"),
        F.col("region").alias("warehouse_region"), F.col("country").alias("warehouse_country"))
    cust = dim_customer.select("customer_id", "customer_segment", "industry")
    prod = dim_product.select(
        F.col("product_id").alias("main_product_id"), F.col("product_name").alias("main_product_name"),
        F.col("category").alias("main_category"), F.col("subcategory").alias("main_subcategory"))
    exp = dim_date.select(F.col("date_key").alias("expected_date_key"),
                          F.col("year_month").alias("expected_year_month"),
                          F.col("year_quarter").alias("expected_year_quarter"))
    act = dim_date.select(F.col("date_key").alias("actual_date_key"),
                          F.col("year_month").alias("actual_year_month"),
                          F.col("year_quarter").alias("actual_year_quarter"))
    df = (with_main_product(fact, prod)
          .join(F.broadcast(dim_carrier), "carrier_id", "left")
          .join(F.broadcast(wh), "warehouse_id", "left")
          .join(cust, "customer_id", "left")
          .join(F.broadcast(exp), "expected_date_key", "left")
          .join(F.broadcast(act), "actual_date_key", "left"))
    df = df.withColumns({
        "delivery_status": F.when(F.col("is_late") == 1, "Late").otherwise("On Time"),
        "delay_bucket": delay_bucket("delay_days"),
    })
    return df.select(
        "order_id", "order_date", "expected_delivery_date", "actual_delivery_date", "order_year",
        "order_month", "order_quarter", "order_year_month", "region", "country", "order_status",
        "priority_level", "order_value", "shipping_cost", "shipping_cost_ratio", "total_items",
        "total_lines", "delay_days", "is_late", "lead_time_days", "carrier_name", "carrier_type",
        "service_level", "warehouse_name", "warehouse_city", "warehouse_region", "warehouse_country",
        "customer_segment", "industry", "main_product_id", "main_product_name", "main_category",
        "main_subcategory", "expected_year_month", "expected_year_quarter", "actual_year_month",
        "actual_year_quarter", "delivery_status", "delay_bucket",
    )


def views(star) -> dict[str, DataFrame]:
    """The eight views of a star schema, by name."""
    fact = star.fact
    return {
        "v_kpi_global": v_kpi_global(fact),
        "v_kpi_by_carrier": v_kpi_by_carrier(fact, star.dim_carrier),
        "v_kpi_by_warehouse": v_kpi_by_warehouse(fact, star.dim_warehouse),
        "v_kpi_by_region": v_kpi_by_region(fact),
        "v_kpi_monthly": v_kpi_monthly(fact),
        "v_kpi_by_priority": v_kpi_by_priority(fact),
        "v_delay_distribution": v_delay_distribution(fact),
        "v_order_detail": v_order_detail(fact, star.dim_carrier, star.dim_warehouse, star.dim_customer,
                                         star.dim_product, star.dim_date),
    }


def register_views(spark: SparkSession, star, prefix: str = "") -> list[str]:
    """Register the star's tables and the eight views as temporary views,
    so ``spark.sql('SELECT * FROM v_kpi_by_carrier')`` works.  Returns the
    registered names."""
    names = []
    tables = {name: star.table(name) for name in star.available()}
    for name, df in {**tables, **views(star)}.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
