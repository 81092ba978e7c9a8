"""Time intelligence, ranks, lifted slicers and alert bands on small
made-up fact tables."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelstar.operators import measures as M
from parcelstar.operators.model import Star
from parcelstar.plans import analysis, kpis
from factrows import fact

D = dt.date


def _orders(month_counts, late=None):
    rows, late = [], late or {}
    for (y, m), n in month_counts.items():
        for i in range(n):
            rows.append({"order_id": f"O{y}{m:02d}{i:03d}", "order_date": D(y, m, 1),
                         "is_late": 1 if i < late.get((y, m), 0) else 0, "order_value": 10.0})
    return rows


def test_mom_growth_counts_empty_months(spark):
    out = {r.year_month: r for r in M.orders_mom_growth(fact(spark, _orders({(2023, 1): 10, (2023, 3): 20}))).collect()}
    assert list(out) == ["2023-01", "2023-02", "2023-03"]
    assert (out["2023-02"].total_orders, out["2023-02"].previous_orders, out["2023-02"].mom_growth_pct) == (0, 10, -100.0)
    assert (out["2023-03"].previous_orders, out["2023-03"].mom_growth_pct) == (0, 0.0)
    assert out["2023-01"].mom_growth_pct == 0.0


def test_pooled_three_months(spark):
    f = fact(spark, _orders({(2023, 1): 2, (2023, 2): 10}, late={(2023, 1): 1, (2023, 2): 1}))
    out = {r.year_month: r for r in M.late_rate_3m_pooled(f).collect()}
    assert out["2023-02"].late_rate_3m_pct == pytest.approx(100 * 2 / 12)


def test_year_to_date_restarts_and_december_equals_year(spark):
    f = fact(spark, _orders({(2022, 11): 1, (2022, 12): 2, (2023, 2): 3}))
    out = {r.year_month: r for r in M.year_to_date(f).collect()}
    assert out["2022-12"].orders_ytd == 3 and out["2023-01"].orders_ytd == 0 and out["2023-02"].orders_ytd == 3
    assert out["2023-02"].revenue_ytd == 30.0


def test_yoy_growth(spark):
    f = fact(spark, _orders({(2022, 3): 2, (2023, 3): 3}))
    out = {r.year_month: r for r in M.revenue_yoy_growth(f).collect()}
    assert out["2023-03"].previous_year_revenue == 20.0 and out["2023-03"].yoy_growth_pct == pytest.approx(50.0)
    assert out["2022-03"].yoy_growth_pct == 0.0
    years = [tuple(r) for r in M.revenue_yoy_growth(f, grain="year").collect()]
    assert [y for y, *_ in years] == [2022, 2023] and years[1][2] == years[0][1]
    assert years[1][3] == pytest.approx(100 * (years[1][1] / years[0][1] - 1))


def test_rolling_mean_of_rounded_rates_skips_empty_months(spark):
    rows = []
    for m, late in zip((1, 2, 4, 5), (1, 2, 3, 4)):
        rows += [{"order_id": f"O{m}{i}", "order_date": D(2023, m, 1), "is_late": 1 if i < late else 0}
                 for i in range(10)]
    out = [r.rolling_3m_late_rate for r in analysis.rolling_late_rate(fact(spark, rows)).collect()]
    assert out == [10.0, 15.0, 20.0, 30.0]


def _carriers(spark, rates):
    rows = []
    for cid, late in rates.items():
        rows += [{"order_id": f"{cid}-{i}", "order_date": D(2023, 1, 1), "carrier_id": cid, "is_late": 1 if i < late else 0}
                 for i in range(100)]
    return fact(spark, rows)


def _star(spark, f):
    carriers = spark.createDataFrame(
        [(c, f"Name {c}", "Air" if c < "C4" else "Sea", "Express") for c in ("C1", "C2", "C3", "C4", "C5", "C6")],
        "carrier_id string, carrier_name string, carrier_type string, service_level string")
    return Star.from_tables(spark, fact_orders=f, dim_carrier=carriers)


def test_rank_methods_on_ties(spark):
    f = _carriers(spark, {"C1": 1, "C2": 2, "C3": 2, "C4": 2, "C5": 3, "C6": 3})
    star = _star(spark, f)
    ranks = {r.carrier_id: (r.dense_rank, r.standard_rank) for r in M.carrier_rank_by_late_rate(star).collect()}
    assert [ranks[c] for c in ("C1", "C2", "C3", "C4", "C5", "C6")] == [(1, 1), (2, 2), (2, 2), (2, 2), (3, 5), (3, 5)]
    avg = {r.carrier_id: r.rank_by_laterate for r in kpis.kpi_by_carrier(f, star.dim_carrier).collect()}
    assert [avg[c] for c in ("C1", "C2", "C3", "C4", "C5", "C6")] == [1, 3, 3, 3, 5, 5]


def test_pooled_rate_ignores_carrier_slicer(spark):
    f = _carriers(spark, {"C1": 10, "C2": 30})
    star = _star(spark, f)
    out = M.carrier_late_rate_vs_avg(star, {"carrier_name": ["Name C1"]}).collect()
    assert len(out) == 1 and out[0].gap_points == pytest.approx(-10.0)
    ranked = M.carrier_rank_by_late_rate(star, {"carrier_type": ["Air"], "carrier_name": ["Name C2"]}).collect()
    assert [(r.carrier_id, r.dense_rank) for r in ranked] == [("C2", 2)]


def test_slicers_and_unknown_keys(spark):
    rows = [{"order_id": "A", "order_date": D(2023, 5, 1), "carrier_id": "C1", "priority_level": "Critical"},
            {"order_id": "B", "order_date": D(2024, 5, 1), "carrier_id": "C1", "priority_level": "Critical"},
            {"order_id": "C", "order_date": D(2023, 6, 1), "carrier_id": "C99", "priority_level": "Critical"},
            {"order_id": "D", "order_date": D(2023, 6, 1), "carrier_id": "C4", "priority_level": "High"}]
    star = _star(spark, fact(spark, rows))
    got = sorted(r.order_id for r in M.slice_orders(star, {"order_year": [2023], "carrier_type": ["Air"]}).collect())
    assert got == ["A"]
    got = sorted(r.order_id for r in M.slice_orders(star, {"order_date": ("2023-05-01", "2023-06-01")}).collect())
    assert got == ["A", "C", "D"]
    got = sorted(r.order_id for r in M.slice_orders(star, M.PRESETS["year_2024"]).collect())
    assert got == ["B"]



def test_alert_band_edges(spark):
    from parcelstar.functions.labels import late_rate_color, late_rate_status
    df = spark.createDataFrame([(14.99,), (15.0,), (25.0,)], "r double")
    got = [(r.s, r.c) for r in df.select(late_rate_status("r").alias("s"), late_rate_color("r").alias("c")).collect()]
    assert got == [("NORMAL", "#27AE60"), ("WARNING", "#E67E22"), ("CRITICAL", "#C0392B")]


def test_revenue_text(spark):
    from parcelstar.functions.labels import revenue_text
    df = spark.createDataFrame([(1250000.0,), (999.0,), (1500.0,), (0.4,)], "v double")
    assert [r.t for r in df.select(revenue_text("v").alias("t")).collect()] == ["1.2M €", "999 €", "1.5K €", "0 €"]
