"""Each cleaning branch on small hand-made records (all values are made up
for the tests)."""

from __future__ import annotations

import datetime as dt

from parcelstar.operators.cleaning import clean_order_lines, clean_orders, parquet_stage
from parcelstar.operators.model import build_dim_date, rollup_order_lines
from parcelstar.session import new_run_dir
from parcelstar.sources.schemas import ORDER_HEADERS, ORDER_LINES

TS = dt.datetime(2023, 1, 1)


def header(order_id, record_no, order_date="2023-01-10", expected="2023-01-15", actual="2023-01-14",
           carrier="CAR001", cost=10.0, value=100.0, status="Delivered", priority="Standard"):
    return (order_id, "CUST000000001", order_date, expected, actual, carrier, "WH-A", "Europe", "France",
            status, cost, value, priority, TS, record_no)


def run(spark, rows):
    df = spark.createDataFrame(rows, ORDER_HEADERS)
    return {r.order_id: r for r in clean_orders(df, parquet_stage(new_run_dir(spark, "test"))).collect()}


def test_keeps_smallest_record_and_drops_missing_keys(spark):
    out = run(spark, [
        header("ORD1", 5, value=500.0), header("ORD1", 2, value=200.0), header("ORD1", 2, value=200.0),
        header(None, 1), header("ORD2", 3, order_date="not-a-date"), header("ORD3", 4, order_date="2023-02-30"),
        header("ORD4", 6, order_date=" 2023-01-10"),
    ])
    assert set(out) == {"ORD1"}
    assert out["ORD1"].order_value == 200.0


def test_dates_carrier_and_labels(spark):
    out = run(spark, [
        header("A", 1, carrier=None, actual=None, status="  delivered ", priority=" high"),
        header("B", 2, carrier="CAR002", status="Lost", priority=None),
        header("C", 3, carrier="CAR002", status=None, priority="CRITICAL"),
        header("D", 4, carrier="CAR001", actual="2023-01-01"),
        header("E", 5, carrier="CAR001", status="In Transit"),
    ])
    # Mode tie CAR001 (2) vs CAR002 (2): the smallest id wins.
    assert out["A"].carrier_id == "CAR001"
    assert out["A"].actual_delivery_date == dt.date(2023, 1, 15)
    assert (out["A"].order_status, out["A"].priority_level) == ("Delivered", "High")
    assert (out["B"].order_status, out["B"].priority_level) == ("Delivered", "Standard")
    assert (out["C"].order_status, out["C"].priority_level) == ("Delivered", "Critical")
    assert out["D"].actual_delivery_date == dt.date(2023, 1, 15)  # before the order: order date + 5
    assert out["E"].order_status == "In Transit"


def test_cost_imputation_rounding_and_negatives(spark):
    out = run(spark, [
        header("A", 1, carrier="CAR001", cost=10.0), header("B", 2, carrier="CAR001", cost=20.0),
        header("C", 3, carrier="CAR001", cost=None), header("D", 4, carrier="CAR009", cost=None),
        header("E", 5, carrier="CAR002", cost=-3.0, value=-50.0), header("F", 6, carrier="CAR002", cost=1.005),
    ])
    assert out["C"].shipping_cost == 15.0  # carrier median of 10 and 20
    # CAR009 has no cost at all: median of the filled column (-3, 1.005, 10, 15, 20) = 10.
    assert out["D"].shipping_cost == 10.0
    assert out["E"].shipping_cost == 0.0 and out["E"].order_value == 50.0
    assert out["F"].shipping_cost == 1.0  # 1.005 rounds half-even at 2 places (binary value below the tie)


def test_outlier_replaced_by_p99(spark):
    rows = [header(f"O{i:03d}", i, cost=10.0 + (i % 5)) for i in range(200)]
    rows.append(header("BIG", 1000, cost=400000.0))
    out = run(spark, rows)
    costs = sorted([10.0 + (i % 5) for i in range(200)] + [400000.0])
    pos = 0.99 * (len(costs) - 1)
    lo = int(pos)
    p99 = costs[lo] + (costs[lo + 1] - costs[lo]) * (pos - lo)
    assert out["BIG"].shipping_cost == round(p99, 4)
    assert out["O001"].shipping_cost == 11.0


def test_constant_cost_flags_nothing(spark):
    out = run(spark, [header(f"O{i}", i, cost=7.0) for i in range(10)])
    assert {r.shipping_cost for r in out.values()} == {7.0}


def test_lines_cleaning_and_rollup(spark):
    orders = spark.createDataFrame([header("ORD1", 1), header("ORD2", 2)], ORDER_HEADERS)
    lines = spark.createDataFrame([
        ("L1", "ORD1", "P1", 2, 10.0, None, 0.0),
        ("L1", "ORD1", "P1", 2, 10.0, None, 0.0),
        ("L2", "ORD1", "P2", 1, 40.0, 1.5, 99.0),
        ("L3", "ORD1", "P3", 4, 5.0, -0.2, 0.0),
        ("L4", "ORD1", None, 1, 5.0, 0.0, 5.0),
        ("L5", "ORD1", "P4", 0, 5.0, 0.0, 0.0),
        ("L6", "ORD9", "P4", 1, 5.0, 0.0, 5.0),
        ("L7", "ORD2", "P5", 3, None, 0.0, 1.0),
    ], ORDER_LINES)
    clean = clean_order_lines(lines, clean_orders(orders))
    got = {r.order_line_id: r for r in clean.collect()}
    assert set(got) == {"L1", "L2", "L3"}
    assert (got["L1"].discount, got["L1"].line_total) == (0.0, 20.0)
    assert (got["L2"].discount, got["L2"].line_total) == (1.0, 0.0)
    assert (got["L3"].discount, got["L3"].line_total) == (0.0, 20.0)
    roll = rollup_order_lines(clean).collect()
    assert len(roll) == 1
    r = roll[0]
    assert (r.total_items, r.total_lines, r.lines_total_value) == (7, 3, 40.0)
    assert r.avg_unit_price == 18.33 and r.avg_discount == 0.3333
    # L1 and L3 tie on the largest total: the smaller line id wins.
    assert r.main_product_id == "P1"


def test_calendar_attributes(spark):
    cal = {r.date: r for r in build_dim_date(spark, "2021-12-31", "2022-01-03").collect()}
    assert len(cal) == 4
    d = cal[dt.date(2022, 1, 1)]
    assert (d.date_key, d.week, d.day_of_week, d.is_weekend, d.year_quarter, d.day_name, d.month_abbr) == (
        20220101, 52, 5, True, "2022-Q1", "Saturday", "Jan")
    assert cal[dt.date(2022, 1, 3)].day_of_week == 0


def test_cleaning_plan_has_no_python_udf(spark, sf001):
    from parcelstar.sources.tables import RawTables
    clean_orders(RawTables(spark, sf001).order_headers).createOrReplaceTempView("cleaned_for_plan")
    plan = spark.sql("EXPLAIN FORMATTED SELECT count(*) FROM cleaned_for_plan").first()[0]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
