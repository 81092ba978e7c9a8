"""Reports that plan ahead: growth, backlog, unusual months, carrier choice,
causes of delay, customer loyalty and the dashboard's saved views.

Each adds the fact up by its keys before it joins attributes, so a busy
warehouse or customer costs a row per group, not per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions import aggregates as A
from parcelstar.functions.numeric import MONEY, pct, pct_or_zero, r2
from parcelstar.operators.layout import spread
from parcelstar.operators.measures import measure, selected_value
from parcelstar.operators.model import with_main_product

ALL_REGIONS = "All Regions"


def region_growth_by_year(fact: DataFrame) -> DataFrame:
    """Revenue and late rate per region and order year beside the calendar
    year before, and the same over all regions."""
    totals = lambda df: df.agg(F.sum("total_orders").alias("total_orders"), F.sum("late").alias("late"),
                               A.money_total("revenue").alias("total_revenue"))
    per = fact.groupBy("region", "order_year").agg(
        A.orders().alias("total_orders"), A.late().alias("late"), A.money_total("order_value").alias("revenue"))
    regions = totals(per.groupBy("region", "order_year")).withColumn("overall", F.lit(False))
    overall = totals(per.groupBy("order_year")).select(
        F.lit(ALL_REGIONS).alias("region"), "order_year", "total_orders", "late", "total_revenue", F.lit(True).alias("overall"))
    year_before = Window.partitionBy("overall", "region").orderBy("order_year").rangeBetween(-1, -1)
    rate = pct("late", "total_orders")
    before = lambda c: F.first(c).over(year_before)
    return (regions.union(overall).withColumn("late_rate_pct", rate)
            .withColumns({"previous_year_revenue": F.coalesce(before("total_revenue"), F.lit(0.0)),
                          "late_rate_change_points": F.col("late_rate_pct") - before("late_rate_pct")})
            .select("region", "order_year", "total_orders", "total_revenue", "previous_year_revenue",
                    pct_or_zero(F.col("total_revenue") - F.col("previous_year_revenue"), "previous_year_revenue")
                    .alias("revenue_growth_pct"), "late_rate_pct", "late_rate_change_points")
            .orderBy("order_year", "region"))


def daily_warehouse_backlog(fact: DataFrame) -> DataFrame:
    """Orders placed, delivered and still open per warehouse and day, over
    every day between the first order and the last movement; cancelled
    orders don't count."""
    live = fact.filter(F.col("order_status") != "Cancelled")
    move = lambda day, placed, delivered: F.struct(F.col(day).alias("day"), F.lit(placed).alias("placed"),
                                                   F.lit(delivered).alias("delivered"))
    moves = live.select("warehouse_id", F.explode(F.array(move("order_date", 1, 0), move("actual_delivery_date", 0, 1)))
                        .alias("m")).select("warehouse_id", "m.*").filter(F.col("day").isNotNull())
    days = moves.groupBy("warehouse_id", "day").agg(F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered"))
    ends = live.agg(F.min("order_date").alias("first"), F.greatest(F.max("order_date"), F.max("actual_delivery_date")).alias("last"))
    span = ends.select(F.struct("first", "last")).scalar()
    calendar = days.select("warehouse_id").distinct().select(
        "warehouse_id", F.explode(F.sequence(span["first"], span["last"])).alias("day"))
    so_far = Window.partitionBy("warehouse_id").orderBy("day")
    keys = [F.col("c.warehouse_id").eqNullSafe(F.col("d.warehouse_id")), F.col("c.day") == F.col("d.day")]
    none = F.lit(0).cast("long")
    return (calendar.alias("c").join(days.alias("d"), keys, "left")
            .select("c.warehouse_id", "c.day", F.coalesce("placed", none).alias("placed"),
                    F.coalesce("delivered", none).alias("delivered"))
            .withColumn("open_orders", F.sum(F.col("placed") - F.col("delivered")).over(so_far))
            .orderBy("warehouse_id", "day"))


def warehouse_late_anomalies(fact: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Months in which a warehouse's late rate leaves the range that chance
    explains, given its usual rate and the month's orders."""
    warehouse = Window.partitionBy("warehouse_id")
    usual, n = F.col("usual_rate_pct"), F.col("total_orders")
    spread = F.lit(sigmas) * F.sqrt(usual * (100 - usual) / n)
    return (fact.groupBy("warehouse_id", "order_year_month").agg(A.orders().alias("total_orders"), A.late().alias("late"))
            .withColumns({"late_rate_pct": pct("late", "total_orders"),
                          "usual_rate_pct": pct(F.sum("late").over(warehouse), F.sum("total_orders").over(warehouse))})
            .withColumns({"lower_limit_pct": F.greatest(usual - spread, F.lit(0.0)),
                          "upper_limit_pct": F.least(usual + spread, F.lit(100.0))})
            .withColumn("signal", F.when(F.col("late_rate_pct") > F.col("upper_limit_pct"), "HIGH")
                        .when(F.col("late_rate_pct") < F.col("lower_limit_pct"), "LOW").otherwise("NORMAL"))
            .drop("late").orderBy("warehouse_id", "order_year_month"))


def carrier_choice_by_route(fact: DataFrame, dim_customer: DataFrame, dim_carrier: DataFrame,
                            min_orders: int = 50) -> DataFrame:
    """The most punctual known carrier with more than ``min_orders`` orders
    on each route (warehouse to the customer's region) and priority level,
    beside the route's own late rate."""
    route = ["warehouse_id", "customer_region", "priority_level"]
    regions = dim_customer.select("customer_id", F.col("region").alias("customer_region"))
    per = (fact.groupBy("customer_id", "warehouse_id", "priority_level", "carrier_id")
           .agg(A.orders().alias("n"), A.late().alias("late")).join(regions, "customer_id")
           .groupBy(*route, "carrier_id").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
           .join(F.broadcast(dim_carrier.select("carrier_id", F.lit(True).alias("known"))), "carrier_id", "left"))
    rate = pct("late", "n")
    candidate = F.when(F.col("known") & (F.col("n") > min_orders), F.struct(rate.alias("rate"), "carrier_id", "n"))
    return (per.groupBy(*route).agg(F.sum("n").alias("total_orders"), pct(F.sum("late"), F.sum("n")).alias("late_rate_pct"),
                                    F.min(candidate).alias("best"))
            .select(*route, "total_orders", "late_rate_pct", F.col("best.carrier_id").alias("best_carrier_id"),
                    F.col("best.n").alias("best_carrier_orders"), F.col("best.rate").alias("best_late_rate_pct"))
            .orderBy(*route))


def delay_drivers(analytics: DataFrame) -> DataFrame:
    """Late rates by every likely cause, each with its gap to the overall
    rate and the late orders above what that rate would give."""
    members: dict[str, Column] = {
        "service_level": F.col("service_level"),
        "carrier_type_region": F.concat("carrier_type", F.lit(" / "), "region"),
        "quarter": F.concat(F.lit("Q"), F.col("order_quarter").cast("string")),
        "priority_level": F.col("priority_level"),
        "main_category": F.col("main_category"),
        "warehouse_id": F.col("warehouse_id"),
    }
    combined = analytics.groupBy(*(c.alias(name) for name, c in members.items())).agg(
        A.orders().alias("n"), A.late().alias("late"))
    drivers = F.explode(F.array(*(F.struct(F.lit(name).alias("driver"), F.col(name).alias("member")) for name in members)))
    per = combined.select(drivers.alias("d"), "n", "late").groupBy("d.driver", "d.member").agg(
        F.sum("n").alias("total_orders"), F.sum("late").alias("late_orders"))
    driver = Window.partitionBy("driver")
    late, orders = F.sum("late_orders").over(driver), F.sum("total_orders").over(driver)
    return (per.withColumns({"late_rate_pct": pct("late_orders", "total_orders"), "overall": pct(late, orders),
                             "excess_late_orders": r2(F.col("late_orders") - F.col("total_orders") * (late / orders))})
            .select("driver", "member", "total_orders", "late_orders", "late_rate_pct",
                    (F.col("late_rate_pct") - F.col("overall")).alias("gap_points"), "excess_late_orders")
            .orderBy("driver", "member"))


def reorder_after_delay(fact: DataFrame, dim_customer: DataFrame, days: int = 30) -> DataFrame:
    """How many customers order again within ``days`` of a delivery, after
    late and after punctual ones, per segment.

    A customer's orders and deliveries become a row per day, so the look
    ahead covers at most ``days`` rows whatever the customer's volume."""
    day = lambda c: F.datediff(F.col(c), F.lit("1970-01-01"))
    latest = fact.agg(F.max("order_date")).scalar()
    counted = F.col("actual_delivery_date") <= F.date_sub(latest, days)
    flag = lambda late: (counted & (F.col("is_late") == late)).cast("long")
    event = lambda when, orders, punctual, late: F.struct(
        day(when).alias("day"), F.lit(orders).alias("orders"), punctual.alias("punctual"), late.alias("late"))
    none = F.lit(0).cast("long")
    daily = (fact.select("customer_id", F.explode(F.array(
        event("order_date", 1, none, none), event("actual_delivery_date", 0, flag(0), flag(1)))).alias("e"))
        .select("customer_id", "e.*").filter(F.col("day").isNotNull())
        .groupBy("customer_id", "day").agg(*(F.sum(c).alias(c) for c in ("orders", "punctual", "late"))))
    ahead = Window.partitionBy("customer_id").orderBy("day").rangeBetween(1, days)
    again = F.coalesce(F.sum("orders").over(ahead) > 0, F.lit(False)).cast("long")
    sides = F.explode(F.array(*(F.struct(F.lit(i).alias("is_late"), F.col(c).alias("n")) for i, c in enumerate(("punctual", "late")))))
    per = (daily.withColumn("again", again).select("customer_id", "again", sides.alias("s"))
           .groupBy("customer_id", "s.is_late").agg(F.sum("s.n").alias("n"), F.sum(F.col("s.n") * F.col("again")).alias("m"))
           .filter("n > 0"))
    return (per.join(dim_customer.select("customer_id", "customer_segment"), "customer_id", "left")
            .groupBy("customer_segment", "is_late").agg(F.sum("n").alias("orders"), F.sum("m").alias("reordered"))
            .withColumn("reorder_rate_pct", pct("reordered", "orders")).orderBy("customer_segment", "is_late"))


def dashboard_saved_views(fact: DataFrame, dim_carrier: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """The executive cards of the three saved views, with traffic-light
    colours and the names of what each view selects."""
    saved = {
        "Europe": F.col("region") == "Europe",
        "Critical late orders": (F.col("priority_level") == "Critical") & (F.col("is_late") == 1),
        "Performance 2024": F.col("order_year") == 2024,
    }
    names = F.filter(F.array(*(F.when(rule, F.lit(name)) for name, rule in saved.items())), lambda v: v.isNotNull())
    rows = (fact.join(F.broadcast(dim_carrier.select("carrier_id", "carrier_name")), "carrier_id", "left")
            .join(F.broadcast(dim_warehouse.select("warehouse_id", "warehouse_name")), "warehouse_id", "left")
            .withColumn("view", F.explode(names)))
    cards = rows.groupBy("view").agg(
        *map(measure, ("total_orders", "total_revenue", "on_time_rate_pct", "late_orders_count", "avg_lead_time_days",
                       "shipping_cost_ratio_pct")),
        selected_value("region", ALL_REGIONS).alias("selected_region"), selected_value("carrier_name", "All Carriers").alias("selected_carrier"),
        selected_value("warehouse_name", "All Warehouses").alias("selected_warehouse"))
    on_time = F.col("on_time_rate_pct")
    return cards.select(
        "view", "total_orders", "total_revenue", "on_time_rate_pct",
        F.when(on_time >= 85, "green").when(on_time >= 75, "orange").otherwise("red").alias("on_time_colour"),
        F.col("late_orders_count").alias("late_orders"),
        F.when(pct("late_orders_count", "total_orders") > 20, "red").alias("late_orders_colour"),
        "avg_lead_time_days", "shipping_cost_ratio_pct", "selected_region", "selected_carrier", "selected_warehouse",
    ).orderBy("view")


def customer_late_streaks(fact: DataFrame) -> DataFrame:
    """Late deliveries per customer, in all and in a row, so that accounts at
    risk of leaving get a call.

    A customer with very many orders never stands in one task with all of them:
    each day is summed up alone, by how many orders are late at its start, at
    its end and in a row, and the days are then joined in order.  A day is
    followed in the order that its rows are sorted in, so they are held once."""
    day = ["customer_id", "order_date"]
    in_order = Window.partitionBy(*day).orderBy("order_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    value, on_time = F.col("order_value").cast(MONEY), F.col("is_late") == 0
    placed = spread(fact.select(*day, "order_id", "is_late", "order_value"), *day).withColumn("place", F.row_number().over(in_order))
    followed = placed.withColumn("run", F.col("place") - F.coalesce(F.max(F.when(on_time, F.col("place"))).over(so_far), F.lit(0)))
    days = followed.groupBy(*day).agg(
        F.count("*").alias("n"), F.sum("is_late").alias("late"), F.sum(value).alias("value"), F.sum(F.when(~on_time, value)).alias("late_value"),
        F.coalesce(F.min(F.when(on_time, F.col("place"))) - 1, F.count("*")).alias("first"), F.max("run").cast("long").alias("longest"),
        (F.count("*") - F.coalesce(F.max(F.when(on_time, F.col("place"))), F.lit(0))).alias("last"), (F.min("is_late") == 0).alias("broken"))
    per = days.groupBy("customer_id").agg(
        F.sum("n").alias("total_orders"), F.sum("late").alias("late_orders"), F.coalesce(F.sum("value").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("late_value").cast("double"), F.lit(0.0)).alias("late_revenue"), F.max("order_date").alias("last_order_date"),
        F.array_sort(F.collect_list(F.struct("order_date", "first", "longest", "last", "broken"))).alias("days"))  # a struct a day at most

    def follow(done: Column, d: Column) -> Column:
        joined = done["current"] + d["first"]
        return F.struct(F.when(d["broken"], d["last"]).otherwise(joined).alias("current"),
                        F.greatest(done["longest"], joined, d["longest"]).alias("longest"))

    none = F.lit(0).cast("long")
    streak = F.aggregate("days", F.struct(none.alias("current"), none.alias("longest")), follow)
    return per.withColumn("streak", streak).select(
        "customer_id", "total_orders", "late_orders", "total_revenue", "late_revenue", "last_order_date",
        F.col("streak.longest").alias("longest_late_streak"), F.col("streak.current").alias("current_late_streak")).orderBy("customer_id")


def shipping_cost_by_product(lines: DataFrame, fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """What the transport of each product costs: every order's shipping cost is
    charged to its lines by weight, or evenly if none weighs anything."""
    products = dim_product.select(F.col("product_id").alias("main_product_id"), "category",
                                  F.when(F.col("weight") > 0, F.col("weight")).alias("weight"))
    weighed = with_main_product(lines.withColumnRenamed("product_id", "main_product_id"), products).withColumn(
        "kg", F.col("quantity") * F.coalesce("weight", F.lit(0.0)))
    order = Window.partitionBy("order_id")
    share = F.coalesce(F.try_divide("kg", F.sum("kg").over(order)), F.lit(1.0) / F.count("*").over(order))
    parts = weighed.withColumn("share", share).join(fact.select("order_id", F.col("shipping_cost").alias("cost")), "order_id")
    return (parts.groupBy(F.col("main_product_id").alias("product_id")).agg(
        F.max("category").alias("category"), F.sum("quantity").alias("total_quantity"), F.sum("kg").alias("shipped_weight_kg"),
        F.sum(F.col("line_total").cast(MONEY)).cast("double").alias("line_revenue"),
        F.coalesce(F.sum(F.col("cost") * F.col("share")), F.lit(0.0)).alias("shipping_cost"))
        .withColumn("shipping_ratio_pct", pct("shipping_cost", "line_revenue")).orderBy("product_id"))
