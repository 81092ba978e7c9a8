"""Joined views, sliced measures and checks on hand-made tables (all values
are made up), and the whole path over data with NULLs and repeated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factrows import fact_rows
from parcelstar.operators import measures as M
from parcelstar.operators import quality as Q
from parcelstar.operators.model import Star, build_dim_date, with_main_product
from parcelstar.plans import jobs, kpis, reports, views
from parcelstar.plans.versions import current_version_dir
from parcelstar.sources.schemas import ANALYTICS_EXTRA, CARRIERS, CUSTOMERS, PRODUCTS, WAREHOUSES
from parcelstar.sources.tables import RawTables, read_parquet, write_csv

PLACED, PROMISED, ARRIVED = dt.date(2023, 12, 20), dt.date(2023, 12, 28), dt.date(2024, 1, 5)
KEYS = {"order_date_key": 20231220, "expected_date_key": 20231228, "actual_date_key": 20240105}


@pytest.fixture(scope="module")
def star(spark):
    table = lambda schema, *rows: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    fact = fact_rows(spark, [
        {"customer_id": "K1", "carrier_id": "C1", "warehouse_id": "W1", "main_product_id": "P1", "region": "Europe", "country": "France",
         "order_date": PLACED, "expected_delivery_date": PROMISED, "actual_delivery_date": ARRIVED, "is_late": 1, "delay_days": 8,
         "priority_level": "High", **KEYS},
        {"customer_id": "K9", "carrier_id": "C9", "warehouse_id": None, "main_product_id": None, "order_date": PLACED,
         "order_value": 30.0, "priority_level": "High", "order_date_key": 20231220},
    ])
    return Star.from_tables(
        spark, fact_orders=fact, dim_date=build_dim_date(spark, "2023-12-01", "2024-01-31"),
        dim_carrier=table(CARRIERS, {"carrier_id": "C1", "carrier_name": "Swift", "carrier_type": "Air", "service_level": "Express"}),
        dim_warehouse=table(WAREHOUSES, {"warehouse_id": "W1", "warehouse_name": "Dock", "city": "Lyon", "region": None, "country": "France"}),
        dim_customer=table(CUSTOMERS, {"customer_id": "K1", "customer_segment": "B2B", "industry": None, "country": "Peru", "region": "South"}),
        dim_product=table(PRODUCTS, {"product_id": "P1", "product_name": "Bolt", "category": "Tools", "subcategory": None}))


def test_order_detail_row(star):
    rows = {r.order_id: r for r in views.views(star)["v_order_detail"].collect()}
    known, unknown = rows["O0000"], rows["O0001"]
    assert (known.carrier_name, known.warehouse_city, known.warehouse_region, known.customer_segment, known.main_product_name,
            known.main_category) == ("Swift", "Lyon", None, "B2B", "Bolt", "Tools")
    assert (known.expected_year_month, known.expected_year_quarter, known.actual_year_month, known.actual_year_quarter) == (
        "2023-12", "2023-Q4", "2024-01", "2024-Q1")
    assert (known.delivery_status, known.delay_bucket, unknown.delivery_status, unknown.delay_bucket) == (
        "Late", "8-14 days late", "On Time", "On Time")
    assert {unknown[c] for c in ("carrier_name", "warehouse_name", "industry", "main_product_name", "actual_year_month")} == {None}


@pytest.mark.parametrize("role, quarters", [("order", {"2023-Q4": 2}), ("expected", {"2023-Q4": 1, None: 1}), ("actual", {"2024-Q1": 1, None: 1})])
def test_measures_by_each_date_role(star, role, quarters):
    rows = M.measure_by(star, ["total_orders"], ["year_quarter"], date_role=role).collect()
    assert {r.year_quarter: r.total_orders for r in rows} == quarters


def test_measures_by_customer_and_product(star):
    rows = M.measure_by(star, ["total_revenue", "late_rate_pct"], ["customer_region", "category"]).collect()
    assert {tuple(r) for r in rows} == {("South", "Tools", 10.0, 100.0), (None, None, 30.0, 0.0)}


def test_segment_and_category_reports(star):
    segments = {r.customer_segment: r.total_orders for r in reports.kpi_by_customer_segment(star.fact, star.dim_customer).collect()}
    assert segments["B2B"] == 1
    assert [(r.main_category, r.total_orders, r.total_revenue) for r in kpis.kpi_by_category(star.fact, star.dim_product).collect()] == [("Tools", 1, 10.0)]


def test_analytics_rows(star):
    rows = {r.order_id: r for r in jobs.build_analytics_dataset(star.fact, star.dim_carrier, star.dim_warehouse, star.dim_product).collect()}
    extra = lambda r: tuple(r[f.name] for f in ANALYTICS_EXTRA.fields)
    assert extra(rows["O0000"]) == ("Swift", "Air", "Express", "Dock", "Lyon", None, "France", "Tools", None, 0, 0, 0, "8-14 days late")
    assert extra(rows["O0001"]) == (*[None] * 9, 1, 0, 1, "On Time")


def test_orders_of_a_busy_product_are_spread(spark, star):
    busy = fact_rows(spark, [{"main_product_id": "P1" if i % 2 else None} for i in range(2000)])
    products = star.dim_product.selectExpr("product_id AS main_product_id", "category").hint("merge")
    joined = with_main_product(busy, products)
    assert {(r.category, r.n) for r in joined.groupBy("category").agg(F.count("*").alias("n")).collect()} == {("Tools", 1000), (None, 1000)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join these few rows again
    try:
        shares = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(shares) > 4 and max(r["count"] for r in shares) < 800


def test_constraints_count_missing_attributes(star):
    found = {(r.table_name, r.constraint): r.violations for r in Q.check_constraints({n: star.table(n) for n in Q.PRIMARY_KEYS}).collect()}
    for rule in (("dim_warehouse", "not_null:region"), ("dim_customer", "not_null:industry"), ("dim_product", "not_null:subcategory"),
                 ("fact_orders", "not_null:region"), ("fact_orders", "not_null:warehouse_id"),
                 ("fact_orders", "foreign_key:carrier_id->dim_carrier.carrier_id")):
        assert found[rule] == 1, rule
    assert found["dim_carrier", "not_null:carrier_name"] == 0


def test_contract_names_missing_and_unexpected_columns(spark):
    table = spark.createDataFrame([("C", 1)], "carrier_id string, extra int")
    rows = Q.check_contract(spark, {"carriers": table}, {"carriers": ["carrier_id", "carrier_name"]}).collect()
    assert {tuple(r) for r in rows} == {("carriers", "carrier_name", "missing"), ("carriers", "extra", "unexpected")}


def test_delays_on_a_bin_edge(spark):
    fact = fact_rows(spark, [{"is_late": 1, "delay_days": d} for d in (1, 24, 47)])
    rows = {r.bin: r for r in reports.delay_histogram(fact, bins=30).collect()}
    assert [b for b, r in rows.items() if r.order_count] == [1, 16, 30]
    assert rows[16].bin_start == 24.0 and rows[30].bin_end == 47.0


def test_parquet_names_are_normalized_and_missing_columns_fail(spark, scratch):
    row = spark.createDataFrame([("C1", "Swift", "Air", "Express")], "`Carrier-ID` string, carrier_name string, carrier_type string, service_level string")
    row.write.parquet(f"{scratch}/good")
    assert read_parquet(spark, f"{scratch}/good", CARRIERS).first().carrier_id == "C1"
    row.drop("Carrier-ID").write.parquet(f"{scratch}/bad")
    with pytest.raises(ValueError, match="carrier_id"):
        read_parquet(spark, f"{scratch}/bad", CARRIERS)


def test_csv_input_gives_the_same_tables(spark, sf001, scratch):
    raw = RawTables(spark, sf001)
    for name in ("customers", "carriers", "products"):
        write_csv(raw.table(name), f"{scratch}/{name}.csv")
        got, want = RawTables(spark, scratch, "csv").table(name), raw.table(name)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_readers_keep_the_last_complete_version(spark, star, scratch):
    jobs.build_star_schema(star, scratch)
    before = current_version_dir(spark, scratch)
    star.fact.write.parquet(f"{scratch}/versions/99999999999999999999-stopped/fact_orders")
    assert current_version_dir(spark, scratch) == before
    assert jobs.read_star(spark, before).fact.count() == 2


def test_reports_without_line_columns_never_read_the_lines(spark, sf001, scratch):
    fact = Star.from_source(spark, sf001, staging_dir=scratch).fact
    for report in (reports.country_late_rates(fact), reports.late_rate_by_weekday(fact)):
        report.createOrReplaceTempView("planned")
        assert "order_lines" not in spark.sql("EXPLAIN FORMATTED SELECT * FROM planned").first()[0]


def test_odd_tables_clean_to_one_row_an_order(spark, odd_dir, scratch):
    star = Star.from_source(spark, odd_dir, staging_dir=scratch)
    orders = star.clean_orders
    assert orders.count() == orders.select("order_id").distinct().count() > 0
    assert orders.filter("order_id IS NULL OR order_date IS NULL OR shipping_cost IS NULL").count() == 0
    assert star.fact.count() == orders.count()
