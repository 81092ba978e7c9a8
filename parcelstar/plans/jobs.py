"""Batch jobs: clean, model, publish, export, and the whole run.

Every job writes Parquet (or CSV for the KPI export) under a destination
folder and returns a small DataFrame of row counts computed by reading the
written datasets back, so the counts describe what is actually on disk.

Outputs are replaced whole (``mode('overwrite')``).  The modelling job
and publishing jobs write a complete new version of their tables and then
mark it complete, so a failed run leaves the previous set readable.
The whole run keeps its outputs apart by the source files they come from,
with a marker for each finished stage; run again after a stop, it skips the
stages finished for the same files and overwrites the partial output of the
interrupted one, so every dataset ends up the same.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from parcelstar.functions.numeric import MONEY
from parcelstar.operators.cleaning import clean_order_lines, clean_orders, parquet_stage
from parcelstar.operators.model import STAR_TABLES, Star, build_analytics_dataset
from parcelstar.operators.quality import quality_report
from parcelstar.plans.kpis import KPI_TABLES, kpi_tables, top_worst_carriers
from parcelstar.plans.versions import complete_version, current_version_dir, new_version_dir
from parcelstar.plans.views import register_views
from parcelstar.sources.schemas import CLEAN_ORDER_LINES, CLEAN_ORDERS, FACT_ORDERS
from parcelstar.sources.storage import exists
from parcelstar.sources.tables import RawTables, read_parquet, write_csv

log = logging.getLogger(__name__)

PUBLISHED_TABLES = STAR_TABLES[:-1]
MONTH_PARTS = 16
CHANGES = {"orders_before": "long", "orders_after": "long", "added": "long", "removed": "long", "changed": "long",
           "revenue_before": MONEY, "revenue_after": MONEY}


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the dataset at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def row_counts(spark: SparkSession, paths: dict[str, str], label: str = "table_name", fmt: str = "parquet") -> DataFrame:
    """(label, rows) per written dataset, counted from the files."""
    parts = []
    for name, p in paths.items():
        reader = spark.read.option("header", True).csv(p) if fmt == "csv" else spark.read.parquet(p)
        parts.append(reader.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------

def write_clean_orders(raw: RawTables, dest: str) -> DataFrame:
    """Write the clean orders and, next to them, the orders quality report
    (computed against the written table); return the written orders."""
    spark = raw.spark
    orders_path = _path(dest, "clean_orders")
    write_parquet(clean_orders(raw.order_headers, parquet_stage(_path(dest, "_staging"))), orders_path)
    orders = read_parquet(spark, orders_path, CLEAN_ORDERS)
    write_parquet(quality_report(raw.order_headers, orders, "orders"), _path(dest, "orders_quality_report"))
    return orders


def write_clean_lines(raw: RawTables, orders: DataFrame, dest: str) -> DataFrame:
    """Write the clean lines of the given clean orders; return them."""
    lines_path = _path(dest, "clean_order_lines")
    write_parquet(clean_order_lines(raw.order_lines, orders), lines_path)
    return read_parquet(raw.spark, lines_path, CLEAN_ORDER_LINES)


def run_cleaning(raw: RawTables, dest: str) -> DataFrame:
    """Write the clean orders, then the clean lines (against the written
    orders, which cuts the lineage of the cleaning statistics), then the
    quality report next to them."""
    orders = write_clean_orders(raw, dest)
    write_clean_lines(raw, orders, dest)
    names = ("clean_orders", "clean_order_lines", "orders_quality_report")
    return row_counts(raw.spark, {n: _path(dest, n) for n in names}, "dataset")


def read_clean(spark: SparkSession, clean_dir: str, raw: RawTables | None = None) -> Star:
    """A star schema over clean tables written by :func:`run_cleaning`."""
    star = Star(spark, raw)
    star._tables["clean_orders"] = read_parquet(spark, _path(clean_dir, "clean_orders"), CLEAN_ORDERS)
    star._tables["clean_order_lines"] = read_parquet(spark, _path(clean_dir, "clean_order_lines"), CLEAN_ORDER_LINES)
    return star


# --------------------------------------------------------------------------
# Modelling
# --------------------------------------------------------------------------

def build_star_schema(star: Star, dest: str) -> DataFrame:
    """Write the calendar, four dimensions, the fact and the analytics
    table as a new version, then mark it complete.

    The fact is written first and the analytics table is built from the
    written fact, so the line rollup and its join run once."""
    spark = star.spark
    root = new_version_dir(dest)
    paths = {t: _path(root, t) for t in STAR_TABLES}
    for t in ("dim_customer", "dim_product", "dim_carrier", "dim_warehouse", "dim_date", "fact_orders"):
        write_parquet(star.table(t), paths[t])
    written = Star.from_tables(spark, **{t: spark.read.parquet(paths[t]) for t in STAR_TABLES[:-1]})
    write_parquet(build_analytics_dataset(written.fact, written.dim_carrier, written.dim_warehouse,
                                          written.dim_product), paths["analytics"])
    complete_version(spark, root)
    return row_counts(spark, paths)


def read_star(spark: SparkSession, star_dir: str) -> Star:
    """A star schema over tables written by :func:`build_star_schema` or
    :func:`publish_star`."""
    tables = {}
    for t in STAR_TABLES:
        try:
            tables[t] = spark.read.parquet(_path(star_dir, t))
        except AnalysisException:
            continue
    if "fact_orders" in tables:
        # A month-partitioned fact reads its partition column back last and as text.
        tables["fact_orders"] = tables["fact_orders"].select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_ORDERS.fields])
    return Star.from_tables(spark, **tables)


# --------------------------------------------------------------------------
# Publishing
# --------------------------------------------------------------------------

def publish_star(star: Star, dest: str, register: bool = True) -> DataFrame:
    """Publish a new version of the five dimensions and the fact, laid out by order month
    (one folder per ``order_year_month``, rows sorted by order id within a
    file) so that date slicers prune files.  The fact is dealt out by month and
    a part of the order ids, so a busy month is spread over several tasks, each
    task writes files for only a few months, and the fact is computed once: no
    sample of it is needed to find ranges.  Then register the published
    tables and the eight views by name and report the row counts read back."""
    spark = star.spark
    root = new_version_dir(dest)
    paths = {t: _path(root, t) for t in PUBLISHED_TABLES}
    for t in PUBLISHED_TABLES[:-1]:
        write_parquet(star.table(t), paths[t])
    fact = (star.fact.repartition("order_year_month", F.pmod(F.xxhash64("order_id"), F.lit(MONTH_PARTS)))
            .sortWithinPartitions("order_year_month", "order_id"))
    write_parquet(fact, paths["fact_orders"], partition_by="order_year_month")
    complete_version(spark, root)
    if register:
        published = read_star(spark, root)
        register_views(spark, published)
    return row_counts(spark, paths)


def apply_extract(raw: RawTables, records: DataFrame, dest: str, staging_dir: str) -> DataFrame:
    """Apply an extract of order header records to the star published under
    ``dest``, the first one included, and report per order month what changed.

    Cleaning fills gaps with figures taken over all orders, so an extract can
    restate any order.  The records are therefore kept beside the published
    tables, and every extract cleans and publishes all of them anew; copies, and
    an extract that is applied twice, change nothing.  ``raw`` gives the other
    tables."""
    spark = raw.spark
    kept = _path(dest, "records")
    records.write.mode("append").parquet(kept)
    before = read_star(spark, current_version_dir(spark, dest)).fact if exists(spark, _path(dest, "versions/*/_complete")) else None
    everything = raw.with_table("order_headers", spark.read.parquet(kept))
    publish_star(Star(spark, everything, staging_dir), dest, register=False)
    after = read_star(spark, current_version_dir(spark, dest)).fact
    return changes_by_month(after.limit(0) if before is None else before, after)


def changes_by_month(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue per order month in two states of the fact, and how
    many orders the month gained, lost and kept with other values.  An order
    that moves to another month leaves one and enters the other.

    Whole rows are compared by a digest of 128 bits, so that only it, the month
    and the value of an order are sent to its other state."""
    fields = [c for name in FACT_ORDERS.names for c in (F.col(name), F.col(name).isNull())]  # a hash passes over NULLs
    digest = F.struct(F.xxhash64(*fields).alias("low"), F.xxhash64(F.lit("high"), *fields).alias("high")).alias("digest")
    row = lambda df, name: df.select("order_id", F.struct("order_year_month", "order_value", digest).alias(name))
    both = row(before, "b").join(row(after, "a"), "order_id", "full")
    same_month = F.coalesce(F.col("a.order_year_month") == F.col("b.order_year_month"), F.lit(False))
    changed = same_month & (F.col("a.digest") != F.col("b.digest"))
    money = lambda c: F.col(c).cast(MONEY)
    side = lambda name, **counts: F.when(F.col(name).isNotNull(), F.struct(
        F.col(f"{name}.order_year_month").alias("order_year_month"),
        *(F.coalesce(counts.get(c, F.lit(0)).cast(kind), F.lit(0).cast(kind)).alias(c) for c, kind in CHANGES.items())))
    sides = F.explode(F.array_compact(F.array(
        side("b", orders_before=F.lit(1), removed=~same_month, revenue_before=money("b.order_value")),
        side("a", orders_after=F.lit(1), added=~same_month, changed=changed, revenue_after=money("a.order_value")))))
    sums = both.select(sides.alias("s")).select("s.*").groupBy("order_year_month").agg(*(F.sum(c).alias(c) for c in CHANGES))
    return sums.select("order_year_month", *(F.col(c).cast("double" if c.startswith("revenue") else "long").alias(c) for c in CHANGES)).orderBy(
        "order_year_month")


# --------------------------------------------------------------------------
# KPI export
# --------------------------------------------------------------------------

def export_kpis(star: Star, dest: str) -> DataFrame:
    """Write the seven KPI tables as CSV datasets with a header, each from
    one written fact, of which each reads its own columns, and log the best
    and worst carriers."""
    spark = star.spark
    fact = star.store_fact().fact
    materialized = Star.from_tables(spark, fact_orders=fact, dim_carrier=star.dim_carrier, dim_warehouse=star.dim_warehouse,
                                    dim_product=star.dim_product)
    tables = kpi_tables(materialized)
    paths = {}
    for name in KPI_TABLES:
        paths[name] = _path(dest, name)
        # KPI tables hold one row per carrier, warehouse, month or region: one ordered file each.
        write_csv(tables[name].coalesce(1), paths[name])
    for row in top_worst_carriers(tables["kpi_by_carrier"]).collect():
        log.info("carrier %s #%d: %s %s late %.2f%% of %d orders", row.side, row.position, row.carrier_id,
                 row.carrier_name, row.late_rate_pct, row.total_orders)
    return row_counts(spark, paths, "dataset", fmt="csv")


# --------------------------------------------------------------------------
# The whole run
# --------------------------------------------------------------------------

def _source_mark(spark: SparkSession, source_dir: str) -> str:
    """A name that changes when a source file is added, removed or replaced."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_dir)
             .select(F.xxhash64("path", "modificationTime", "length").alias("h")))
    return str(files.agg(F.coalesce(F.sum(F.col("h").cast("decimal(20,0)")), F.lit(0))).first()[0]).replace("-", "n")


def run_dir(spark: SparkSession, source_dir: str, dest: str) -> str:
    """Where :func:`run_order_analytics` keeps the outputs of these source files."""
    return _path(dest, "sources", _source_mark(spark, source_dir))


def run_order_analytics(spark: SparkSession, source_dir: str, dest: str, fmt: str = "parquet") -> DataFrame:
    """Clean, report quality, model, publish and export, restartable.

    Outputs and a ``_done/<stage>`` marker for each finished stage lie in
    :func:`run_dir`, a folder of ``dest`` that stands for the names, sizes and
    times of the source files.  A rerun for the same files skips the stages
    with a marker and overwrites what an interrupted stage left behind; other
    files, or the same ones changed, never meet its outputs."""
    dest = run_dir(spark, source_dir, dest)
    raw = RawTables(spark, source_dir, fmt)
    clean_dir, star_dir = _path(dest, "clean"), _path(dest, "star")
    pub_dir, kpi_dir = _path(dest, "published"), _path(dest, "kpis")

    def stage(name: str, work) -> None:
        marker = _path(dest, "_done", name)
        if exists(spark, marker):
            return
        work()
        spark.createDataFrame([(name,)], "value string").coalesce(1).write.mode("overwrite").text(marker)

    stage("clean", lambda: run_cleaning(raw, clean_dir).collect())
    stage("model", lambda: build_star_schema(read_clean(spark, clean_dir, raw), star_dir).collect())
    star = read_star(spark, current_version_dir(spark, star_dir))
    stage("publish", lambda: publish_star(star, pub_dir, register=False).collect())
    stage("export", lambda: export_kpis(star, kpi_dir).collect())

    current = current_version_dir(spark, star_dir)
    parquet = {
        "clean_orders": _path(clean_dir, "clean_orders"),
        "clean_order_lines": _path(clean_dir, "clean_order_lines"),
        "orders_quality_report": _path(clean_dir, "orders_quality_report"),
        **{t: _path(current, t) for t in STAR_TABLES},
    }
    kpis = {name: _path(kpi_dir, name) for name in KPI_TABLES}
    return row_counts(spark, parquet, "dataset").unionByName(row_counts(spark, kpis, "dataset", fmt="csv"))
