"""Steps that hold many rows in memory get them in small shares, each row once."""

from __future__ import annotations

import pytest

from factrows import fact_rows
from parcelstar.operators.quality import duplicate_counts
from parcelstar.plans import planning
from parcelstar.sources.schemas import CARRIERS
from parcelstar.sources.tables import one_row_a_line, read_csv_fields


def _plan(spark, df) -> str:
    df.createOrReplaceTempView("layout_for_plan")
    return spark.sql("EXPLAIN SELECT * FROM layout_for_plan").first()[0]


def test_streaks_follow_small_shares_of_the_days(spark):
    plan = _plan(spark, planning.customer_late_streaks(fact_rows(spark, [{"customer_id": "K1"}])))
    assert "REPARTITION_BY_NUM" in plan


def test_duplicates_are_dealt_out_before_they_are_grouped(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 1), (None, 1), (None, None), ("b", 1), ("b", 1)], "k string, v int")
    assert tuple(duplicate_counts(rows, ["k"]).first()) == (7, 4)
    assert tuple(duplicate_counts(rows).first()) == (7, 2)
    assert tuple(duplicate_counts(rows.where("k = 'a'"), ["k"]).first()) == (2, 1)
    assert tuple(duplicate_counts(rows.limit(0), ["k"]).first()) == (None, None)
    plan = _plan(spark, duplicate_counts(rows))
    assert plan.rindex("HashAggregate(keys=[k") < plan.index("REPARTITION_BY_NUM")


@pytest.mark.parametrize("name, in_lines", [("North", True), ('"No ""1"", East"', True), ('"two\nlines"', False), ("a\rb", False)])
def test_large_extracts_are_read_in_parts(spark, scratch, name, in_lines):
    """Made-up carriers; a field with a line break keeps it."""
    head = "carrier_id,carrier_name,carrier_type,service_level\n"
    with open(f"{scratch}/carriers.csv", "w", newline="") as f:
        f.write(head + "".join(f"C{i},{name},Air,Express\n" for i in range(2000)))
    assert one_row_a_line(spark, f"{scratch}/carriers.csv") == in_lines
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        fields = read_csv_fields(spark, f"{scratch}/carriers.csv", CARRIERS)
        assert (fields.rdd.getNumPartitions() > 1) == in_lines
        want = name.strip('"').replace('""', '"')
        assert fields.where(fields.carrier_name == want).select("carrier_id").distinct().count() == fields.count() == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
