"""Star-schema modelling: calendar, dimensions, line rollup, fact and the
wide analytics table, plus the ``Star`` holder that builds them lazily.

The line path stays keyed on ``order_id``: cleaning deals the lines out by
that key once, and the rollup and the join back to the orders use it.  Carrier, warehouse and calendar lookups are
broadcast: the carrier and warehouse masters are fixed lists of a few dozen
rows, and the calendar holds one row per day of the order date range.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar import config
from parcelstar.functions import dates as d
from parcelstar.functions.labels import delay_bucket
from parcelstar.functions.numeric import r2, r4, safe_ratio, small_group_sum
from parcelstar.operators.cleaning import clean_order_lines, clean_orders, parquet_stage
from parcelstar.operators.quantiles import exact_quantiles
from parcelstar.sources.schemas import ANALYTICS, FACT_ORDERS
from parcelstar.sources.tables import RawTables


STAR_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_carrier", "dim_warehouse", "fact_orders", "analytics")


def _select_schema(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def build_dim_date(spark: SparkSession, start=None, end=None, orders: DataFrame | None = None) -> DataFrame:
    """One row per day, both ends included, with calendar attributes.

    Give ``start`` and ``end`` (dates or ``yyyy-MM-dd`` strings), or
    ``orders`` to span the earliest to the latest of its order, expected and
    actual delivery dates.  Week is the ISO week, day_of_week 0 is Monday.
    """
    if orders is not None:
        bounds = orders.agg(
            F.least(F.min("order_date"), F.min("expected_delivery_date"), F.min("actual_delivery_date")).alias("lo"),
            F.greatest(F.max("order_date"), F.max("expected_delivery_date"), F.max("actual_delivery_date")).alias("hi"),
        )
    else:
        bounds = spark.range(1).select(F.to_date(F.lit(str(start))).alias("lo"), F.to_date(F.lit(str(end))).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    dt = F.col("date")
    return days.select(
        d.date_key(dt).alias("date_key"),
        dt.alias("date"),
        F.year(dt).alias("year"),
        F.quarter(dt).alias("quarter"),
        F.month(dt).alias("month"),
        d.month_name(dt).alias("month_name"),
        d.month_abbr(dt).alias("month_abbr"),
        F.weekofyear(dt).alias("week"),
        F.dayofmonth(dt).alias("day_of_month"),
        d.day_of_week(dt).alias("day_of_week"),
        d.day_name(dt).alias("day_name"),
        d.is_weekend(dt).alias("is_weekend"),
        d.year_month(dt).alias("year_month"),
        d.year_quarter(dt).alias("year_quarter"),
    )


def _dimension(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per distinct non-NULL key; rows sharing a key are copies."""
    return df.select(key, *cols).filter(F.col(key).isNotNull()).dropDuplicates([key])


def build_dim_customer(customers: DataFrame) -> DataFrame:
    return _dimension(customers, "customer_id", ["customer_segment", "industry", "country", "region"])


def build_dim_product(products: DataFrame) -> DataFrame:
    return _dimension(products, "product_id", ["product_name", "category", "subcategory", "weight", "volume"])


def build_dim_carrier(carriers: DataFrame) -> DataFrame:
    return _dimension(carriers, "carrier_id", ["carrier_name", "carrier_type", "service_level"])


def build_dim_warehouse(warehouses: DataFrame) -> DataFrame:
    return _dimension(warehouses, "warehouse_id", ["warehouse_name", "city", "region", "country"])


def rollup_order_lines(lines: DataFrame) -> DataFrame:
    """Per order with lines: items, line count, unweighted mean price (r2)
    and discount (r4), line value (r2) and the main product, the product of
    the largest line total (ties to the smallest order_line_id)."""
    mean = lambda c: F.try_divide(small_group_sum(c), F.count(c).cast("double"))
    return lines.groupBy("order_id").agg(
        F.sum("quantity").cast("long").alias("total_items"),
        F.count(F.lit(1)).alias("total_lines"),
        r2(mean("unit_price")).alias("avg_unit_price"),
        r4(mean("discount")).alias("avg_discount"),
        r2(small_group_sum("line_total")).alias("lines_total_value"),
        F.min_by("product_id", F.struct((-F.col("line_total")).alias("neg_total"), F.col("order_line_id"))).alias("main_product_id"),
    )


def main_product(lines: DataFrame) -> DataFrame:
    """order_id and the product of its largest line (ties: smallest line id)."""
    return rollup_order_lines(lines).select("order_id", "main_product_id")


def add_date_attributes(df: DataFrame) -> DataFrame:
    """yyyymmdd keys of the three dates and the order's year, month,
    quarter and year-month."""
    od = F.col("order_date")
    return df.withColumns({
        "order_date_key": d.date_key("order_date"),
        "expected_date_key": d.date_key("expected_delivery_date"),
        "actual_date_key": d.date_key("actual_delivery_date"),
        "order_year": F.year(od),
        "order_month": F.month(od),
        "order_quarter": F.quarter(od),
        "order_year_month": d.year_month(od),
    })


def add_delivery_metrics(df: DataFrame, late_threshold_days: int = config.LATE_THRESHOLD_DAYS) -> DataFrame:
    """delay_days = actual - expected (signed), is_late = delay above the
    threshold, lead_time_days = actual - order date; 0 when a date is NULL."""
    delay = F.coalesce(F.datediff("actual_delivery_date", "expected_delivery_date"), F.lit(0))
    lead = F.coalesce(F.datediff("actual_delivery_date", "order_date"), F.lit(0))
    return df.withColumns({
        "delay_days": delay.cast("int"),
        "is_late": (delay > F.lit(late_threshold_days)).cast("int"),
        "lead_time_days": lead.cast("int"),
    })


def shipping_cost_ratio(cost="shipping_cost", value="order_value"):
    """r4(cost / value); NULL when the value is 0."""
    return r4(safe_ratio(cost, value))


def build_fact_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The order-grain fact: clean orders left-joined to their line rollup
    (NULL line metrics for orders without lines), with date keys, delivery
    metrics and the cost ratio.

    An order has one rollup, so a task can look up those of its share in
    memory and need not sort the orders."""
    fact = orders.join(rollup_order_lines(lines).hint("shuffle_hash"), "order_id", "left")
    fact = add_date_attributes(fact)
    fact = add_delivery_metrics(fact)
    fact = fact.withColumn("shipping_cost_ratio", shipping_cost_ratio())
    return _select_schema(fact, FACT_ORDERS)


def add_order_flags(df: DataFrame, q: float = config.HIGH_VALUE_QUANTILE) -> DataFrame:
    """is_on_time, is_critical and is_high_value (value at or above the
    interpolated ``q`` quantile of all order values)."""
    edge = exact_quantiles(df, "order_value", [q]).select("q0").scalar()
    return df.withColumns({
        "is_on_time": (F.lit(1) - F.col("is_late")).cast("int"),
        "is_critical": (F.col("priority_level") == "Critical").cast("int"),
        "is_high_value": F.coalesce((F.col("order_value") >= edge).cast("int"), F.lit(0)),
    })


PRODUCT_PARTS = 32


def with_main_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """``fact`` with the attributes of its main products (``products`` has
    ``main_product_id`` and the attributes; NULLs where it is unknown).

    One product can be in a third of all orders, and many orders have none.
    Each product is listed ``PRODUCT_PARTS`` times and an order meets one of the
    copies by its own id; orders without a product are dealt out freely.  So a
    product's orders never gather in one task, whatever the join."""
    order = F.xxhash64("order_id")
    part = F.when(F.col("main_product_id").isNull(), order).otherwise(F.pmod(order, F.lit(PRODUCT_PARTS)))
    copies = products.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PRODUCT_PARTS - 1).cast("long"))))
    return fact.withColumn("_part", part).join(copies, ["main_product_id", "_part"], "left").drop("_part")


def build_analytics_dataset(fact: DataFrame, dim_carrier: DataFrame, dim_warehouse: DataFrame,
                            dim_product: DataFrame) -> DataFrame:
    """The fact with carrier, warehouse and main-product attributes, order
    flags and a delay bucket.  Unknown keys keep the row with NULLs."""
    wh = dim_warehouse.select("warehouse_id", "warehouse_name", "city",
                              F.col("region").alias("warehouse_region"), F.col("country").alias("warehouse_country"))
    prod = dim_product.select(F.col("product_id").alias("main_product_id"),
                              F.col("category").alias("main_category"), F.col("subcategory").alias("main_subcategory"))
    df = with_main_product(fact, prod).join(F.broadcast(dim_carrier), "carrier_id", "left").join(F.broadcast(wh), "warehouse_id", "left")
    df = add_order_flags(df).withColumn("delay_bucket", delay_bucket("delay_days"))
    return _select_schema(df, ANALYTICS)


@dataclass
class Star:
    """The star schema of one source, built lazily on first use.

    ``Star.from_source(spark, folder)`` cleans and models the raw tables of
    ``folder``; ``Star.from_tables`` wraps tables built or published earlier.
    """

    spark: SparkSession
    raw: RawTables | None = None
    staging_dir: str | None = None
    fact_is_stored: bool = False
    _tables: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                    staging_dir: str | None = None) -> "Star":
        """Clean and model the raw tables of ``source_dir``.  With
        ``staging_dir`` (a folder in the shared work area), the deduplicated
        orders and the counts that the cleaning statistics read are written
        there once and read back, which also cuts their lineage."""
        return cls(spark, RawTables(spark, source_dir, fmt), staging_dir)

    @classmethod
    def from_tables(cls, spark: SparkSession, **tables: DataFrame) -> "Star":
        star = cls(spark, None)
        star._tables.update(tables)
        return star

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            if self.raw is None:
                raise KeyError(f"table {name!r} was not given and there is no raw source")
            self._tables[name] = build()
        return self._tables[name]

    @property
    def clean_orders(self) -> DataFrame:
        stage = parquet_stage(self.staging_dir) if self.staging_dir else None
        return self._get("clean_orders", lambda: clean_orders(self.raw.order_headers, stage))

    @property
    def clean_order_lines(self) -> DataFrame:
        return self._get("clean_order_lines", lambda: clean_order_lines(self.raw.order_lines, self.clean_orders))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: build_dim_date(self.spark, orders=self.clean_orders))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: build_dim_customer(self.raw.customers))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: build_dim_product(self.raw.products))

    @property
    def dim_carrier(self) -> DataFrame:
        return self._get("dim_carrier", lambda: build_dim_carrier(self.raw.carriers))

    @property
    def dim_warehouse(self) -> DataFrame:
        return self._get("dim_warehouse", lambda: build_dim_warehouse(self.raw.warehouses))

    @property
    def fact(self) -> DataFrame:
        """The fact, computed where it is used: a report that needs no line
        column never reads the lines."""
        return self._get("fact_orders", lambda: build_fact_orders(self.clean_orders, self.clean_order_lines))

    def store_fact(self) -> "Star":
        """Write the fact to the staging folder, once, for reports that scan
        it several times; without such a folder it stays lazy."""
        if self.staging_dir and self.raw is not None and not self.fact_is_stored:
            self._tables["fact_orders"] = parquet_stage(self.staging_dir)(self.fact, "fact_orders")
            self.fact_is_stored = True
        return self

    @property
    def analytics(self) -> DataFrame:
        return self._get("analytics", lambda: build_analytics_dataset(
            self.fact, self.dim_carrier, self.dim_warehouse, self.dim_product))

    def table(self, name: str) -> DataFrame:
        """One modelled table by name; only what it needs is built."""
        return {
            "dim_date": Star.dim_date, "dim_customer": Star.dim_customer, "dim_product": Star.dim_product,
            "dim_carrier": Star.dim_carrier, "dim_warehouse": Star.dim_warehouse,
            "fact_orders": Star.fact, "analytics": Star.analytics,
        }[name].fget(self)

    def available(self) -> list[str]:
        """Names of the modelled tables this star holds or can build."""
        return [name for name in STAR_TABLES if name in self._tables or self.raw is not None]
