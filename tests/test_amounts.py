"""Amounts and dates of many rows are read and added up without a slow step
per row, with the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from factrows import fact_rows
from parcelstar.functions.dates import parse_iso_date
from parcelstar.functions.numeric import money_sum, small_group_sum
from parcelstar.operators.model import build_fact_orders
from parcelstar.sources.schemas import CLEAN_ORDER_LINES


@pytest.mark.parametrize("values", [
    [None], [None, 0.0], [0.1, 0.2, -0.3], [19.99, 1234567.89, 0.0001], [0.00005, 0.00015, 1.23456789], [-0.00005],
    [9999999.9999, 1e7, -1e7, 2.5], [9e13] * 12, [9e13, 0.01, None], [float(i % 977) * 1.37 for i in range(500)],
])
def test_sum_of_a_small_group_is_exact(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    got, want = rows.agg(small_group_sum("v"), money_sum("v")).first()
    assert got == want


def test_only_whole_iso_dates_are_read(spark):
    texts = ["2024-02-29", "2023-02-29", "0001-01-01", "9999-12-31", "2024-1-01", " 2024-01-01", "2024-01-01\n", "2024-01-01T00:00",
             "02024-1-01", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_iso_date("t").alias("d"))
    assert [r.t for r in rows.where(F.col("d").isNotNull()).collect()] == ["2024-02-29", "0001-01-01", "9999-12-31"]
    assert rows.where(F.col("d").cast("string") != F.col("t")).isEmpty()


def test_orders_meet_their_rollup_without_a_sort(spark):
    orders = fact_rows(spark, [{}, {}]).drop("total_items", "total_lines", "avg_unit_price", "avg_discount", "lines_total_value", "main_product_id")
    lines = spark.createDataFrame([], CLEAN_ORDER_LINES)
    build_fact_orders(orders, lines).createOrReplaceTempView("meeting_for_plan")
    plan = spark.sql("EXPLAIN SELECT * FROM meeting_for_plan").first()[0]
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
