"""Forecasts, risks, actions, streaks and transport costs on made-up orders."""

from __future__ import annotations

import datetime as dt

import pytest

from factrows import fact_rows
from parcelstar.plans import outlook, planning
from parcelstar.sources.schemas import CARRIERS, ORDER_LINES, PRODUCTS


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_forecast_takes_level_season_and_growth(spark):
    def orders(year, month, n, warehouse="W1"):
        return [{"order_date": dt.date(year, month, 7), "warehouse_id": warehouse}] * n

    rows = [o for year, n in ((2022, 2), (2023, 4)) for m in range(1, 13) for o in orders(year, m, 3 * n if m == 2 else n)]
    rows += orders(2024, 1, 5) + orders(2024, 2, 99) + orders(2024, 1, 1, "new")
    got = {(r.warehouse_id, r.year_month): (round(r.forecast_orders, 6), r.actual_orders)
           for r in outlook.warehouse_order_forecast(fact_rows(spark, rows), "2024-01-01", 14).collect()}
    assert len(got) == 14 and got["W1", "2024-01"] == (8.0, 5)
    assert got["W1", "2024-02"] == (24.0, 99) and got["W1", "2024-03"] == (8.0, 0)
    assert got["W1", "2025-02"] == (48.0, 0)  # a second year of growth


def test_forecast_of_a_short_past(spark):
    fact = fact_rows(spark, [{"order_date": dt.date(2024, m, 1), "warehouse_id": "W1"} for m in (4, 4, 5, 5)])
    assert [r.forecast_orders for r in outlook.warehouse_order_forecast(fact, "2024-06-01", 3).collect()] == [2.0] * 3


def test_risk_follows_the_carrier_and_not_the_outcome(spark, scratch):
    def order(i, year, late):
        return {"order_id": f"{year}-{i}", "carrier_id": "slow" if i % 2 else "fast", "warehouse_id": "W1", "priority_level": "High",
                "order_date": dt.date(year, 1, 1), "order_month": 1, "actual_delivery_date": dt.date(year, 1, 9), "is_late": late}

    past = [order(i, 2023, int(i % 2 == 1 and i % 10 != 1 or i % 20 == 0)) for i in range(400)]
    outlook.learn_late_risk(fact_rows(spark, past), "2024-01-01", f"{scratch}/model")
    scores = []
    for late in (0, 1):
        fact = fact_rows(spark, past + [order(i, 2024, late) for i in range(2)] + [order(2, 2024, late) | {"carrier_id": None}])
        scores.append({r.order_id: round(r.late_probability, 9) for r in outlook.late_risk_scores(fact, "2024-01-01", f"{scratch}/model").collect()})
    assert scores[0] == scores[1] and len(scores[0]) == 3
    assert scores[0]["2024-0"] == pytest.approx(0.1, abs=0.05) and scores[0]["2024-1"] == pytest.approx(0.8, abs=0.05)
    assert 0 < scores[0]["2024-2"] < 1


def test_actions(spark):
    order = lambda carrier, late, ratio, priority="High", value=100.0: {
        "carrier_id": carrier, "is_late": late, "shipping_cost_ratio": ratio, "priority_level": priority, "order_value": value}
    fact = fact_rows(spark, [order("bad", 1, 0.4), order("bad", 1, None, "Critical"), order("good", 0, 0.1), order("good", 0, 0.2),
                             order(None, 1, 0.3), order("good", 0, None, "Standard", 20.0)])
    carriers = _table(spark, CARRIERS, [{"carrier_id": "bad", "service_level": "Economy"}, {"carrier_id": "good", "service_level": "Express"}])
    got = {r.action: [round(x, 6) for x in tuple(r)[1:]] for r in outlook.recommended_actions_impact(fact, carriers).collect()}
    assert got == {"minimum_order_value": [1, 50.0, 60.0, 25.0, 25.0], "reliable_carriers": [1, 50.0, 33.333333, 25.0, 18.75],
                   "standard_service": [0, 50.0, 50.0, 25.0, 25.0]}


def test_late_streaks_cross_days_and_break_within_one(spark):
    days = {1: [1, 1], 2: [1], 3: [1, 0, 1, 1], 4: [0], 5: [1], 9: [1, 1]}
    rows = [{"customer_id": "K1", "order_date": dt.date(2024, 1, d), "is_late": late} for d, lates in days.items() for late in lates]
    rows += [{"customer_id": "K2", "is_late": 0}, {"customer_id": "K3", "is_late": 1, "order_value": None}]
    got = {r.customer_id: (r.total_orders, r.late_orders, r.late_revenue, r.longest_late_streak, r.current_late_streak)
           for r in planning.customer_late_streaks(fact_rows(spark, rows)).collect()}
    assert got == {"K1": (11, 9, 90.0, 4, 3), "K2": (1, 0, 0.0, 0, 0), "K3": (1, 1, 0.0, 1, 1)}


def test_shipping_cost_goes_by_weight(spark):
    line = lambda n, order, product, quantity: {"order_line_id": n, "order_id": order, "product_id": product, "quantity": quantity, "line_total": 5.0}
    lines = _table(spark, ORDER_LINES, [line("1", "O0000", "P1", 3), line("2", "O0000", "P2", 1), line("3", "O0001", "P2", 1), line("4", "O0002", "?", 9),
                                        line("5", "O0002", "P0", 1)])
    products = _table(spark, PRODUCTS, [{"product_id": p, "category": "Tools", "weight": w} for p, w in (("P1", 1.0), ("P2", 2.0), ("P0", -1.0))])
    fact = fact_rows(spark, [{"shipping_cost": c} for c in (10.0, 7.0, 8.0)])
    got = {r.product_id: (r.category, r.shipped_weight_kg, r.shipping_cost, r.shipping_ratio_pct)
           for r in planning.shipping_cost_by_product(lines, fact, products).collect()}
    assert got == {"P1": ("Tools", 3.0, 6.0, 120.0), "P2": ("Tools", 4.0, 11.0, 110.0), "?": (None, 0.0, 4.0, 80.0), "P0": ("Tools", 0.0, 4.0, 80.0)}
