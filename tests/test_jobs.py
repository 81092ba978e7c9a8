"""Batch jobs: outputs read back equal the reports, a rerun after a stop
gives the same datasets, and the published fact is pruned by month."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from factrows import fact_rows
from parcelstar.operators import measures as M
from parcelstar.operators.model import Star
from parcelstar.plans import jobs, kpis
from parcelstar.plans.versions import current_version_dir
from parcelstar.sources.schemas import RAW_SCHEMAS
from parcelstar.sources.tables import RawTables


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_run_is_restartable(spark, sf001, scratch):
    dest = f"{scratch}/run"
    first = _counts(jobs.run_order_analytics(spark, sf001, dest))
    assert set(first) == {"clean_orders", "clean_order_lines", "orders_quality_report", *jobs.STAR_TABLES,
                          *kpis.KPI_TABLES}
    star = Star.from_source(spark, sf001)
    assert first["fact_orders"] == first["analytics"] == first["clean_orders"] == star.clean_orders.count()
    # A stop inside the export: its marker is gone and one dataset is half written.
    outputs = jobs.run_dir(spark, sf001, dest)
    spark.createDataFrame([("partial",)], "x string").write.mode("overwrite").csv(f"{outputs}/kpis/kpi_global")
    shutil.rmtree(f"{outputs}/_done/export")
    again = _counts(jobs.run_order_analytics(spark, sf001, dest))
    assert again == first


def test_run_follows_the_source(spark, sf001, scratch):
    """A source that changes and changes back gets its own rows each time."""
    for name in RAW_SCHEMAS:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.where("record_no % 2 = 0") if name == "order_headers" else rows).coalesce(1).write.parquet(f"{scratch}/half/{name}.parquet")
    runs = [_counts(jobs.run_order_analytics(spark, source, f"{scratch}/run")) for source in (sf001, f"{scratch}/half", sf001)]
    assert runs[0] == runs[2]
    assert 0 < runs[1]["clean_orders"] < runs[0]["clean_orders"]


def test_export_reads_back(spark, sf001, scratch):
    star = Star.from_source(spark, sf001)
    counts = _counts(jobs.export_kpis(star, f"{scratch}/kpis"))
    assert counts["kpi_global"] == 1
    back = spark.read.option("header", True).csv(f"{scratch}/kpis/kpi_by_carrier")
    want = kpis.kpi_by_carrier(star.fact, star.dim_carrier)
    assert back.columns == want.columns
    assert [r.carrier_id for r in back.collect()] == [r.carrier_id for r in want.collect()]


def test_published_fact_prunes_months(spark, sf001, scratch):
    star = Star.from_source(spark, sf001)
    counts = _counts(jobs.publish_star(star, f"{scratch}/pub"))
    assert counts["fact_orders"] == star.fact.count()
    assert spark.sql("SELECT count(*) FROM v_kpi_by_carrier").first()[0] > 0
    published = jobs.read_star(spark, current_version_dir(spark, f"{scratch}/pub"))
    sliced = M.slice_orders(published, {"order_year": [2023], "region": ["Europe"]})
    sliced.createOrReplaceTempView("sliced_for_plan")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM sliced_for_plan").first()[0]
    assert "PartitionFilters: [isnotnull(order_year_month" in plan and "2023-01" in plan
    assert "PushedFilters" in plan and "EqualTo(region,Europe)" in plan


def test_star_schema_versions(spark, sf001, scratch):
    raw_star = Star.from_source(spark, sf001)
    jobs.run_cleaning(raw_star.raw, f"{scratch}/clean")
    counts = _counts(jobs.build_star_schema(jobs.read_clean(spark, f"{scratch}/clean", raw_star.raw), f"{scratch}/star"))
    assert counts["dim_carrier"] == 13 and counts["fact_orders"] == counts["analytics"]
    current = current_version_dir(spark, f"{scratch}/star")
    assert spark.read.parquet(f"{current}/fact_orders").count() == counts["fact_orders"]


def test_a_changed_source_runs_again(spark, scratch):
    table = spark.range(3)
    table.write.parquet(f"{scratch}/in/orders.parquet")
    before = jobs._source_mark(spark, f"{scratch}/in")
    assert jobs._source_mark(spark, f"{scratch}/in") == before
    table.write.mode("append").parquet(f"{scratch}/in/orders.parquet")
    assert jobs._source_mark(spark, f"{scratch}/in") != before


def test_a_later_extract_restates_the_published_star(spark, sf001, scratch):
    raw = RawTables(spark, sf001)
    early = F.col("extracted_at") < "2024-07-01"
    steps = [raw.order_headers.where(early), raw.order_headers.where(~early), raw.order_headers.where(~early)]
    reports = [jobs.apply_extract(raw, records, f"{scratch}/star", f"{scratch}/staging-{i}").collect() for i, records in enumerate(steps)]
    published = jobs.read_star(spark, current_version_dir(spark, f"{scratch}/star")).fact
    want = Star.from_source(spark, sf001).fact
    assert published.count() == want.count() and published.exceptAll(want).isEmpty()
    first, second, third = reports
    for r in second:
        assert r.orders_after == r.orders_before + r.added - r.removed
    assert sum(r.orders_before for r in first) == 0 < sum(r.added for r in second)
    assert sum(r.orders_after for r in second) == want.count()
    assert sum(r.added + r.removed + r.changed for r in third) == 0


def test_changes_by_month(spark):
    day = lambda m: dt.date(2024, m, 5)
    old = fact_rows(spark, [{"order_date": day(1)}, {"order_date": day(1), "region": "Asia"}, {"order_date": day(1)}, {"order_date": day(2)}])
    new = fact_rows(spark, [{"order_date": day(1)}, {"order_date": day(1)}, {"order_date": day(3), "order_value": None}])
    assert [tuple(r) for r in jobs.changes_by_month(old, new).collect()] == [
        ("2024-01", 3, 2, 0, 1, 1, 30.0, 20.0), ("2024-02", 1, 0, 0, 1, 0, 10.0, 0.0), ("2024-03", 0, 1, 1, 0, 0, 0.0, 0.0)]


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    """Orders are compared by a digest, in which NULLs must count too."""
    old, new = fact_rows(spark, [{"region": "Asia"}, {}]), fact_rows(spark, [{"country": "Asia"}, {}])
    changes = jobs.changes_by_month(old, new)
    assert [r.changed for r in changes.collect()] == [1]
    changes.createOrReplaceTempView("changes_for_plan")
    sent = [line for line in spark.sql("EXPLAIN FORMATTED SELECT * FROM changes_for_plan").first()[0].splitlines() if "xxhash64" in line]
    assert sent
