"""Planning reports on hand-made fact rows (all values are made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from factrows import fact_rows
from parcelstar.operators.quality import inject_defects
from parcelstar.plans import history, planning
from parcelstar.sources.schemas import ORDER_HEADERS

DAY = dt.date(2024, 1, 1)


def test_growth_needs_the_calendar_year_before(spark):
    rows = [("A", 2021, 10.0, 1), ("A", 2022, 30.0, 0), ("A", 2024, 5.0, 0), (None, 2022, 7.0, 1)]
    fact = fact_rows(spark, [{"region": r, "order_date": dt.date(y, 5, 1), "order_value": v, "is_late": late} for r, y, v, late in rows])
    got = {(r.region, r.order_year): tuple(r)[2:] for r in planning.region_growth_by_year(fact).collect()}
    assert got == {
        ("A", 2021): (1, 10.0, 0.0, 0.0, 100.0, None), ("A", 2022): (1, 30.0, 10.0, 200.0, 0.0, -100.0),
        ("A", 2024): (1, 5.0, 0.0, 0.0, 0.0, None), (None, 2022): (1, 7.0, 0.0, 0.0, 100.0, None),
        ("All Regions", 2021): (1, 10.0, 0.0, 0.0, 100.0, None), ("All Regions", 2022): (2, 37.0, 10.0, 270.0, 50.0, -50.0),
        ("All Regions", 2024): (1, 5.0, 0.0, 0.0, 0.0, None)}


def test_backlog_balances(spark):
    rng = random.Random(1)
    orders = [{"warehouse_id": rng.choice("VW"), "order_date": DAY + dt.timedelta(a), "actual_delivery_date": None if d is None else DAY + dt.timedelta(a + d),
               "order_status": rng.choice(["Delivered", "Delivered", "Cancelled"])}
              for a, d in ((rng.randrange(20), rng.choice([None, 0, 3, 9])) for _ in range(60))]
    live = [o for o in orders if o["order_status"] != "Cancelled"]
    first = min(o["order_date"] for o in live)
    last = max(max(o["order_date"], o["actual_delivery_date"] or o["order_date"]) for o in live)
    want = {}
    for w in "VW":
        for i in range((last - first).days + 1):
            day, own = first + dt.timedelta(i), [o for o in live if o["warehouse_id"] == w]
            want[w, day] = (sum(o["order_date"] == day for o in own), sum(o["actual_delivery_date"] == day for o in own),
                            sum(o["order_date"] <= day and not (o["actual_delivery_date"] and o["actual_delivery_date"] <= day) for o in own))
    got = {(r.warehouse_id, r.day): tuple(r)[2:] for r in planning.daily_warehouse_backlog(fact_rows(spark, orders)).collect()}
    assert got == want


def test_unusual_months(spark):
    rows = [{"warehouse_id": "W", "order_date": dt.date(2024, m, 1), "is_late": int(m == 3 and i < 20)} for m in range(1, 7) for i in range(40)]
    got = {r.order_year_month: r for r in planning.warehouse_late_anomalies(fact_rows(spark, rows)).collect()}
    assert {m: r.signal for m, r in got.items()} == {f"2024-0{m}": "HIGH" if m == 3 else "NORMAL" for m in range(1, 7)}
    assert got["2024-01"].usual_rate_pct == pytest.approx(100 * 20 / 240) and got["2024-01"].lower_limit_pct == 0.0


def test_best_carrier_of_a_route(spark):
    carriers = spark.createDataFrame([("C1", "One"), ("C2", "Two"), ("C3", "Three")], "carrier_id string, carrier_name string")
    customers = spark.createDataFrame([("K1", "North"), ("K2", "North"), ("K3", None)], "customer_id string, region string")
    rows = [{"customer_id": k, "warehouse_id": "W", "priority_level": "High", "carrier_id": c, "is_late": int(i < late)}
            for k, c, n, late in (("K1", "C1", 3, 1), ("K2", "C1", 3, 1), ("K1", "C2", 6, 2), ("K2", "C3", 2, 0), ("K1", "C9", 9, 0),
                                  ("K3", "C1", 1, 1), ("K9", "C1", 9, 9)) for i in range(n)]
    got = planning.carrier_choice_by_route(fact_rows(spark, rows), customers, carriers, min_orders=5).collect()
    assert {r.customer_region: tuple(r)[3:] for r in got} == {
        "North": (23, pytest.approx(100 * 4 / 23), "C1", 6, pytest.approx(100 / 3)), None: (1, 100.0, None, None, None)}


def test_drivers_cover_every_order(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["Air", None]), rng.choice(["N", None]), rng.choice(["Express", "Economy"]), 1 + i % 4, "High", None, "W", int(i % 3 == 0))
            for i in range(40)]
    table = spark.createDataFrame(rows, "carrier_type string, region string, service_level string, order_quarter int, "
                                        "priority_level string, main_category string, warehouse_id string, is_late int")
    got = planning.delay_drivers(table).collect()
    assert {r.driver for r in got} == {"service_level", "carrier_type_region", "quarter", "priority_level", "main_category", "warehouse_id"}
    for driver in {r.driver for r in got}:
        mine = [r for r in got if r.driver == driver]
        assert sum(r.total_orders for r in mine) == 40 and sum(r.excess_late_orders for r in mine) == pytest.approx(0, abs=0.03)
    both = sum(r[0] is not None and r[1] is not None for r in rows)
    assert [r.total_orders for r in got if r.member == "Air / N"] == [both]


def test_reorders(spark):
    rng = random.Random(3)
    orders = [{"customer_id": rng.choice("abcd"), "order_date": (d := DAY + dt.timedelta(rng.randrange(200))),
               "actual_delivery_date": rng.choice([None, d + dt.timedelta(rng.randrange(9))]), "is_late": rng.randrange(2)} for _ in range(70)]
    segments = {"a": "B2B", "b": "B2B", "c": "SME"}
    latest, want = max(o["order_date"] for o in orders), {}
    for o in orders:
        done = o["actual_delivery_date"]
        if done and done <= latest - dt.timedelta(30):
            again = any(p["customer_id"] == o["customer_id"] and 1 <= (p["order_date"] - done).days <= 30 for p in orders)
            n, m = want.get((segments.get(o["customer_id"]), o["is_late"]), (0, 0))
            want[segments.get(o["customer_id"]), o["is_late"]] = (n + 1, m + again)
    customers = spark.createDataFrame(list(segments.items()), "customer_id string, customer_segment string")
    got = planning.reorder_after_delay(fact_rows(spark, orders), customers).collect()
    assert {(r.customer_segment, r.is_late): (r.orders, r.reordered) for r in got} == want


def test_saved_views(spark):
    carriers = spark.createDataFrame([("C1", "One"), ("C2", "Two")], "carrier_id string, carrier_name string")
    warehouses = spark.createDataFrame([("W", "Dock")], "warehouse_id string, warehouse_name string")
    rows = [{"region": "Europe", "carrier_id": "C1", "warehouse_id": "W", "priority_level": "Critical", "is_late": 1},
            {"region": "Europe", "carrier_id": "C9", "warehouse_id": "X"}, {"region": "Asia", "carrier_id": "C2", "warehouse_id": "W"}]
    got = {r.view: r for r in planning.dashboard_saved_views(fact_rows(spark, rows), carriers, warehouses).collect()}
    assert (got["Europe"].selected_region, got["Europe"].selected_carrier, got["Europe"].on_time_colour) == ("Europe", "One", "red")
    assert (got["Performance 2024"].selected_region, got["Performance 2024"].selected_carrier,
            got["Performance 2024"].selected_warehouse) == ("All Regions", "All Carriers", "Dock")
    assert got["Critical late orders"].late_orders_colour == "red" and got["Critical late orders"].total_orders == 1


def _headers(spark, rows):
    base = {"customer_id": "K", "order_date": "2024-01-01", "warehouse_id": "W", "order_value": 5.0, "country": "France"}
    return spark.createDataFrame([tuple((base | r).get(f.name) for f in ORDER_HEADERS.fields) for r in rows], ORDER_HEADERS)


def test_version_history_is_the_same_in_any_order(spark, tmp_path):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    rows = [{"order_id": "A", "record_no": 1, "extracted_at": at(1), "order_status": "Pending", "shipping_cost": None},
            {"order_id": "A", "record_no": 5, "extracted_at": at(5), "order_status": "Delivered", "shipping_cost": 2.0},
            {"order_id": "A", "record_no": 9, "extracted_at": at(9), "order_status": "Delivered", "shipping_cost": 2.0},
            {"order_id": None, "record_no": 2, "extracted_at": at(2)}]
    want = [(1, 1, at(1), at(5), False, []), (2, 5, at(5), at(9), False, ["order_status", "shipping_cost"]), (3, 9, at(9), None, True, [])]
    records = _headers(spark, rows)
    versions = lambda name: [tuple(r)[1:7] for r in history.order_version_history(spark, f"{tmp_path}/{name}").orderBy("version").collect()]
    for i, loads in enumerate(([rows], [rows[:1], rows[1:]], [rows[2:], rows[:2] + rows[2:3], rows[:1]])):
        for load in loads:
            history.load_order_history(_headers(spark, load), f"{tmp_path}/{i}")
        assert versions(i) == want
    assert history.order_versions(records).count() == 3


def test_loads_write_only_the_orders_they_touch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "WHOLE_EVERY", 3)
    rows = lambda ids, no: _headers(spark, [{"order_id": f"O{i}", "record_no": no * 100 + i, "carrier_id": f"C{no}"} for i in ids])
    parts = lambda: [spark.read.parquet(str(p / "part")).count() for p in sorted((tmp_path / "versions").iterdir())]
    for no, ids in enumerate((range(50), [1, 2], [2, 60], [3], [3])):
        history.load_order_history(rows(ids, no), str(tmp_path))
    # 50 orders, two touched, two touched (one has three records), then all anew, then one again.
    assert parts() == [50, 4, 4, 55, 3]
    table = history.order_version_history(spark, str(tmp_path))
    assert table.count() == 56 and table.where("is_current").count() == 51
    assert [r.version for r in table.where("order_id = 'O2'").orderBy("record_no").collect()] == [1, 2, 3]


def test_defects_hit_records_at_their_rates(spark):
    rows = [{"order_id": f"O{i}", "record_no": i, "carrier_id": "C", "shipping_cost": 5.0, "actual_delivery_date": "2024-01-02"}
            for i in range(20000)]
    clean = _headers(spark, rows + rows[:300])
    dirt = lambda df, seed=42: inject_defects(df, "record_no", ["carrier_id", "shipping_cost"], "shipping_cost", seed=seed)
    dirty = dirt(clean)
    records = dirty.dropDuplicates(["record_no"])
    near = lambda hit, rate: abs(hit - rate * 20000) <= 6 * (rate * 20000) ** 0.5 + 3
    assert near(records.filter("carrier_id IS NULL").count(), 0.03)
    assert near(records.filter("shipping_cost BETWEEN 8000 AND 15000").count(), 0.001)
    assert near(dirty.count() - clean.count(), 0.005)
    assert dirty.distinct().count() == records.count()
    mark = lambda df: df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()[0]
    assert mark(dirty) == mark(dirt(clean.repartition(7))) != mark(dirt(clean, seed=1))
