"""Builder of small, made-up fact tables for tests."""

from __future__ import annotations

import datetime as dt

from parcelstar.sources.schemas import FACT_ORDERS

DEFAULTS = dict(
    customer_id="CUST000000001", carrier_id="CAR001", warehouse_id="WH-A", main_product_id=None,
    expected_delivery_date=None, actual_delivery_date=None, region="Europe", country="France",
    order_status="Delivered", priority_level="Standard", order_value=100.0, shipping_cost=10.0,
    shipping_cost_ratio=0.1, total_items=1, total_lines=1, avg_unit_price=100.0, avg_discount=0.0,
    lines_total_value=100.0, delay_days=0, is_late=0, lead_time_days=5,
)


def fact(spark, rows):
    """``rows``: dicts with at least order_id and order_date (a date)."""
    out = []
    for r in rows:
        v = {**DEFAULTS, **r}
        d: dt.date = v["order_date"]
        v.setdefault("order_year", d.year)
        v.setdefault("order_month", d.month)
        v.setdefault("order_quarter", (d.month - 1) // 3 + 1)
        v.setdefault("order_year_month", f"{d.year:04d}-{d.month:02d}")
        v.setdefault("order_date_key", d.year * 10000 + d.month * 100 + d.day)
        v.setdefault("expected_date_key", None)
        v.setdefault("actual_date_key", None)
        out.append(tuple(v[f.name] for f in FACT_ORDERS.fields))
    return spark.createDataFrame(out, FACT_ORDERS)


def fact_rows(spark, rows):
    """Fact rows from partial dicts; what is not given is NULL."""
    out = []
    for i, r in enumerate(rows):
        placed = r.get("order_date", dt.date(2024, 1, 1))
        full = {"order_id": f"O{i:04d}", "order_date": placed, "order_year": placed.year, "order_quarter": (placed.month + 2) // 3,
                "order_year_month": f"{placed:%Y-%m}", "order_status": "Delivered", "order_value": 10.0, "shipping_cost": 1.0,
                "is_late": 0, "delay_days": 0, "lead_time_days": 3} | r
        out.append(tuple(full.get(f.name) for f in FACT_ORDERS.fields))
    return spark.createDataFrame(out, FACT_ORDERS)
