"""The history of every order: which versions were exported, and when each
was valid.

A load writes the histories of the orders that its extract touches, nothing
else, as a new part of the table.  An order's history is the one in the
latest part that has it, so loads may come in any order and be repeated.
When ``WHOLE_EVERY`` parts have gathered, the next load writes all orders
and readers start from there.  Superseded parts stay, for readers that still
use them; what keeps the storage may remove them by age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.plans.versions import complete_version, new_version_dir
from parcelstar.sources.storage import exists

WHOLE_EVERY = 32


def order_versions(records: DataFrame) -> DataFrame:
    """``records`` with the ``version``, ``valid_to``, ``is_current`` and
    ``changed_columns`` of each, given every record of the orders they hold.
    Records without an order id are left out, copies count once."""
    tracked = sorted(c for c in records.columns if c not in ("order_id", "record_no", "extracted_at"))
    versions = records.filter(F.col("order_id").isNotNull()).dropDuplicates(["order_id", "record_no"])
    order = Window.partitionBy("order_id").orderBy("record_no")
    previous = F.lag(F.struct(*tracked)).over(order)
    changed = F.array(*(F.when(F.col("before").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in tracked))
    return versions.withColumns({
        "before": previous, "version": F.row_number().over(order), "valid_to": F.lead("extracted_at").over(order),
        "is_current": F.lead("record_no").over(order).isNull(),
    }).withColumn("changed_columns", F.array_compact(changed)).drop("before")


def _parts(spark: SparkSession, dest: str) -> list[str]:
    """Paths of the parts that make up the table, oldest first: the latest
    one with all orders and those after it."""
    marks = f"{dest}/versions/*/_complete"
    if not exists(spark, marks):
        return []
    loads = sorted(r.value for r in spark.read.text(marks).collect())  # one row a load
    whole = {r.value for r in spark.read.text(f"{dest}/versions/*/_whole").collect()}
    first = max(i for i, load in enumerate(loads) if load in whole)
    return [f"{dest}/versions/{load}/part" for load in loads[first:]]


def _current(spark: SparkSession, parts: list[str]) -> DataFrame:
    """The rows of each order in the latest of ``parts`` that has it."""
    rows = None
    for i, path in enumerate(parts):
        part = spark.read.parquet(path).withColumn("part", F.lit(i))
        rows = part if rows is None else rows.unionByName(part)
    if len(parts) == 1:
        return rows.drop("part")
    latest = rows.groupBy("order_id").agg(F.max("part").alias("part"))
    return rows.join(latest, ["order_id", "part"], "left_semi").drop("part")


def load_order_history(records: DataFrame, dest: str) -> None:
    """Apply an extract of order header records to the history under ``dest``.

    Only the orders in the extract are worked out anew, from their stored and
    their new records, and written."""
    spark, dest = records.sparkSession, dest.rstrip("/")
    parts = _parts(spark, dest)
    whole = len(parts) % WHOLE_EVERY == 0
    if parts:
        stored = _current(spark, parts).select(records.columns)
        touched = records.select("order_id").distinct()
        records = records.unionByName(stored if whole else stored.join(touched, "order_id", "left_semi"))
    load = new_version_dir(dest)
    order_versions(records).write.parquet(f"{load}/part")
    if whole:
        spark.createDataFrame([(load.rsplit("/", 1)[1],)], "value string").coalesce(1).write.text(f"{load}/_whole")
    complete_version(spark, load)


def order_version_history(spark: SparkSession, dest: str) -> DataFrame:
    """Every exported version of every order, with the time it was valid and
    the columns that changed since the version before."""
    return _current(spark, _parts(spark, dest.rstrip("/"))).select(
        "order_id", "version", "record_no", F.col("extracted_at").alias("valid_from"), "valid_to", "is_current",
        "changed_columns", "order_status", "actual_delivery_date", "shipping_cost")
