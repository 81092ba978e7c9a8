"""Explicit schemas of the raw inputs and of the published tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, DT, TS, B = StringType(), DoubleType(), IntegerType(), LongType(), DateType(), TimestampType(), BooleanType()

# Raw exports. Dates arrive as text and are parsed by the cleaning job.
ORDER_HEADERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_date", S), ("expected_delivery_date", S),
    ("actual_delivery_date", S), ("carrier_id", S), ("warehouse_id", S), ("region", S),
    ("country", S), ("order_status", S), ("shipping_cost", D), ("order_value", D),
    ("priority_level", S), ("extracted_at", TS), ("record_no", L),
)
ORDER_LINES = _schema(
    ("order_line_id", S), ("order_id", S), ("product_id", S), ("quantity", I),
    ("unit_price", D), ("discount", D), ("line_total", D),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("customer_segment", S), ("industry", S), ("country", S), ("region", S),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S),
    ("weight", D), ("volume", D),
)
CARRIERS = _schema(("carrier_id", S), ("carrier_name", S), ("carrier_type", S), ("service_level", S))
WAREHOUSES = _schema(
    ("warehouse_id", S), ("warehouse_name", S), ("city", S), ("region", S), ("country", S),
)

RAW_SCHEMAS = {
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "carriers": CARRIERS,
    "warehouses": WAREHOUSES,
}

# CSV imports hold dates instead of their text.
IMPORTED_SCHEMAS = {
    name: StructType([StructField(f.name, DT if f.name in ("order_date", "expected_delivery_date", "actual_delivery_date")
                                  else f.dataType) for f in schema.fields])
    for name, schema in RAW_SCHEMAS.items()
}

# Cleaned tables.
CLEAN_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_date", DT), ("expected_delivery_date", DT),
    ("actual_delivery_date", DT), ("carrier_id", S), ("warehouse_id", S), ("region", S),
    ("country", S), ("order_status", S), ("shipping_cost", D), ("order_value", D),
    ("priority_level", S),
)
CLEAN_ORDER_LINES = ORDER_LINES

DIM_DATE = _schema(
    ("date_key", I), ("date", DT), ("year", I), ("quarter", I), ("month", I),
    ("month_name", S), ("month_abbr", S), ("week", I), ("day_of_month", I), ("day_of_week", I),
    ("day_name", S), ("is_weekend", B), ("year_month", S), ("year_quarter", S),
)

FACT_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("carrier_id", S), ("warehouse_id", S),
    ("main_product_id", S), ("order_date_key", I), ("expected_date_key", I), ("actual_date_key", I),
    ("order_date", DT), ("expected_delivery_date", DT), ("actual_delivery_date", DT),
    ("order_year", I), ("order_month", I), ("order_quarter", I), ("order_year_month", S),
    ("region", S), ("country", S), ("order_status", S), ("priority_level", S),
    ("order_value", D), ("shipping_cost", D), ("shipping_cost_ratio", D), ("total_items", L),
    ("total_lines", L), ("avg_unit_price", D), ("avg_discount", D), ("lines_total_value", D),
    ("delay_days", I), ("is_late", I), ("lead_time_days", I),
)

ANALYTICS_EXTRA = _schema(
    ("carrier_name", S), ("carrier_type", S), ("service_level", S), ("warehouse_name", S),
    ("city", S), ("warehouse_region", S), ("warehouse_country", S), ("main_category", S),
    ("main_subcategory", S), ("is_on_time", I), ("is_critical", I), ("is_high_value", I),
    ("delay_bucket", S),
)
ANALYTICS = StructType(list(FACT_ORDERS.fields) + list(ANALYTICS_EXTRA.fields))
