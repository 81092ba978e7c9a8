"""Domains, defaults and thresholds shared by the cleaning and KPI code."""

from __future__ import annotations

# Allowed order statuses and priorities after cleaning, and the values that
# replace anything else.
ORDER_STATUSES = ("Delivered", "In Transit", "Pending", "Cancelled", "Returned")
DEFAULT_STATUS = "Delivered"
PRIORITY_LEVELS = ("Standard", "High", "Critical")
DEFAULT_PRIORITY = "Standard"

# Carrier used when no carrier id is known at all.
FALLBACK_CARRIER = "CAR001"

# Cleaning thresholds.
OUTLIER_ZSCORE = 3.5
OUTLIER_CAP_QUANTILE = 0.99
EARLY_DELIVERY_REPAIR_DAYS = 5

# An order is late when it is delivered more than this many days after the
# expected date.
LATE_THRESHOLD_DAYS = 0

# Orders at or above this quantile of order value are high value.
HIGH_VALUE_QUANTILE = 0.75

# Late-rate alert bands: (lower bound inclusive, status, colour), worst first.
LATE_RATE_ALERTS = (
    (25.0, "CRITICAL", "#C0392B"),
    (15.0, "WARNING", "#E67E22"),
)
LATE_RATE_NORMAL = ("NORMAL", "#27AE60")

# Delay buckets: (upper bound inclusive, label); the last label takes the rest.
DELAY_BUCKETS = (
    (0, "On Time"),
    (3, "1-3 days late"),
    (7, "4-7 days late"),
    (14, "8-14 days late"),
)
DELAY_BUCKET_OVERFLOW = ">14 days late"

# Columns each raw table is declared to have.
DECLARED_COLUMNS = {
    "order_headers": (
        "order_id", "customer_id", "order_date", "expected_delivery_date",
        "actual_delivery_date", "carrier_id", "warehouse_id", "region", "country",
        "order_status", "shipping_cost", "order_value", "priority_level",
    ),
    "order_lines": (
        "order_line_id", "order_id", "product_id", "quantity", "unit_price",
        "discount", "line_total",
    ),
    "products": ("product_id", "product_name", "category", "subcategory", "weight", "volume"),
    "carriers": ("carrier_id", "carrier_name", "carrier_type", "service_level"),
    "warehouses": ("warehouse_id", "warehouse_name", "city", "region", "country"),
    "customers": ("customer_id", "customer_segment", "industry", "country", "region"),
}

# KPI grading bands.  Each KPI has a direction and three edges.  For
# "higher is better" KPIs the value is poor below edge 1, acceptable below
# edge 2, good up to and including edge 3, excellent above.  For "lower is
# better" KPIs the value is poor above edge 1, acceptable above edge 2, good
# down to and including edge 3, excellent below.
KPI_GRADE_BANDS = {
    "on_time_rate_pct": ("higher", 75.0, 85.0, 92.0),
    "late_rate_pct": ("lower", 25.0, 15.0, 5.0),
    "avg_lead_time": ("lower", 15.0, 10.0, 5.0),
    "cost_ratio_pct": ("lower", 12.0, 8.0, 5.0),
    "avg_delay_when_late": ("lower", 10.0, 5.0, 2.0),
}
