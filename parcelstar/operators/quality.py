"""Profiling, data-quality reports, contracts, constraints and quarantine.

Reports count in a single aggregate pass per table (``count_if`` and
``count`` per column in one ``agg``), turned into rows with ``unpivot``.
Only exact distinct counts read their columns one by one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar import config
from parcelstar.functions.dates import parse_iso_date
from parcelstar.functions.numeric import MONEY, r2, round_half_even
from parcelstar.operators.layout import spread
from parcelstar.operators.quantiles import exact_quantiles


def _q(c: str) -> str:
    return f"`{c}`"


def _long_rows(one_row: DataFrame, columns: Sequence[str], prefix: str, value: str) -> DataFrame:
    """Unpivot ``prefix + column`` fields of a one-row frame into
    (column, value) rows."""
    return one_row.unpivot([], [F.col(_q(prefix + c)).alias(c) for c in columns], "column", value)


def missing_summary(df: DataFrame) -> DataFrame:
    """Columns holding at least one NULL: count and share (2 places)."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(_q(c)).isNull()).alias("n_" + c) for c in df.columns])
    rows = _long_rows(counts, df.columns, "n_", "missing_count").withColumn("missing_count", F.col("missing_count").cast("long"))
    total = counts.select("__rows").scalar()
    return (rows.filter(F.col("missing_count") > 0)
            .withColumn("missing_pct", r2(F.lit(100.0) * F.col("missing_count") / total))
            .orderBy(F.col("missing_count").desc(), "column"))


def duplicate_counts(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One row: rows and duplicates (rows beyond the first of each group of
    rows equal on ``subset``, all columns by default; NULL equals NULL).

    Few rows are equal, so the rows are dealt out before they are grouped: a
    task then holds the groups of its share, not of all it reads.  Only rows
    without a key may be many; they are counted where they are."""
    cols = [F.col(_q(c)) for c in subset or df.columns]
    count = F.count(F.lit(1)).alias("__n")
    groups = lambda rows: spread(rows.select(*cols), *cols).groupBy(*cols).agg(count).select("__n")
    if len(cols) == 1:
        groups = groups(df.where(cols[0].isNotNull())).union(df.where(cols[0].isNull()).agg(count).where("__n > 0"))
    else:
        groups = groups(df)
    return groups.agg(F.sum("__n").cast("long").alias("rows"), F.sum(F.col("__n") - 1).cast("long").alias("duplicates"))


def duplicate_summary(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per table, duplicates by key and by whole row, with their share (3 places)."""
    parts = []
    for name, df in tables.items():
        for subset_name, subset in (("key", keys[name]), ("all", None)):
            parts.append(duplicate_counts(df, subset).select(
                F.lit(name).alias("table_name"), F.lit(subset_name).alias("subset"), "rows", "duplicates",
                round_half_even(F.lit(100.0) * F.col("duplicates") / F.col("rows"), 3).alias("duplicate_pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Exact number of distinct non-NULL values of each column.

    Several distinct counts in one aggregate would send every row on once per
    column.  Here each column is grouped alone, so a columnar table is still
    read once in all, and values are combined before they are shuffled."""
    counts = [df.select(F.col(_q(c)).alias("value")).distinct().agg(F.lit(c).alias("column"), F.count("value").alias("n")) for c in columns]
    return {r["column"]: r.n for r in reduce(DataFrame.union, counts).collect()} if counts else {}


def quality_report(before: DataFrame, after: DataFrame, dataset: str) -> DataFrame:
    """Per column of the raw table: NULLs before and after cleaning, raw
    distinct values and the rows cleaning removed.

    ``missing_after`` is NULL for a column the cleaned table no longer has.
    The report is built from one row of counters a side and the distinct
    counts of the raw columns.
    """
    cols = before.columns
    b = before.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count_if(F.col(_q(c)).isNull()).alias("m_" + c) for c in cols]).first()
    distinct = distinct_counts(before, cols)
    kept = [c for c in cols if c in after.columns]
    a = after.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(_q(c)).isNull()).alias("m_" + c) for c in kept]).first()
    rows_before, rows_after = int(b["__rows"]), int(a["__rows"])
    rows = [(dataset, c, before.schema[c].dataType.simpleString(), int(b["m_" + c]),
             int(a["m_" + c]) if c in kept else None, distinct[c]) for c in cols]
    report = before.sparkSession.createDataFrame(
        rows, "dataset string, column string, dtype string, missing_before bigint, missing_after bigint, "
              "n_unique bigint")
    return report.select(
        "dataset", "column", "dtype", "missing_before",
        r2(F.lit(100.0) * F.col("missing_before") / F.lit(float(rows_before)) if rows_before else F.lit(None))
        .cast("double").alias("missing_pct_before"),
        "missing_after", "n_unique", F.lit(rows_before).cast("long").alias("rows_before"),
        F.lit(rows_after).cast("long").alias("rows_after"),
        F.lit(rows_before - rows_after).cast("long").alias("rows_dropped"))


def profile_columns(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Columns with at least one NULL: NULL count and share, distinct
    non-NULL values, with the row count and date range on every row.

    A first pass counts NULLs per column (one row of counters); exact
    distinct counts are then computed only for the columns that have NULLs.
    ``df`` is read column by column, so it should be a stored table."""
    cols = df.columns
    nulls = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(_q(c)).isNull()).alias("n_" + c) for c in cols],
                   F.min(date_col).alias("__min_date"), F.max(date_col).alias("__max_date")).collect()[0]
    shown = [c for c in cols if nulls["n_" + c] > 0]
    spark = df.sparkSession
    if not shown:
        return spark.createDataFrame([], "column string, dtype string, n_null bigint, pct_null double, "
                                         "n_unique bigint, rows bigint, min_order_date date, max_order_date date")
    distinct = distinct_counts(df, shown)
    meta = spark.createDataFrame(
        [(c, df.schema[c].dataType.simpleString(), int(nulls["n_" + c]), distinct[c]) for c in shown],
        "column string, dtype string, n_null bigint, n_unique bigint")
    rows = int(nulls["__rows"])
    return (meta.select("column", "dtype", "n_null", r2(F.lit(100.0) * F.col("n_null") / F.lit(rows)).alias("pct_null"),
                        "n_unique", F.lit(rows).cast("long").alias("rows"),
                        F.lit(nulls["__min_date"]).cast("date").alias("min_order_date"),
                        F.lit(nulls["__max_date"]).cast("date").alias("max_order_date"))
            .orderBy("column"))


NUMERIC_PROFILE = ("order_value", "shipping_cost", "delay_days", "lead_time_days", "shipping_cost_ratio")


def describe_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_PROFILE) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max
    per column (2 places).  The columns are stacked into (variable, value)
    rows and grouped once, so the table is scanned a single time."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in cols])).alias("s")
    ).select("s.variable", "s.value")
    per = stacked.groupBy("variable").agg(
        F.count("value").alias("count"),
        F.try_divide(F.sum(F.col("value").cast(MONEY)).cast("double"), F.count("value")).alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(stacked, "value", [0.25, 0.5, 0.75], by=["variable"])
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("variable"))
    return (per.join(quartiles, "variable", "left")
            .select("variable", "count", r2("mean").alias("mean"), r2("std").alias("std"), r2("min").alias("min"),
                    r2("q0").alias("p25"), r2("q1").alias("p50"), r2("q2").alias("p75"), r2("max").alias("max"))
            .orderBy(order))


def check_contract(spark: SparkSession, tables: Mapping[str, DataFrame],
                   declared: Mapping[str, Sequence[str]] = config.DECLARED_COLUMNS) -> DataFrame:
    """Declared columns that a table lacks ('missing') and present columns
    that are not declared ('unexpected').  Reads only the tables' schemas."""
    rows = []
    for name, cols in declared.items():
        present = tables[name].columns
        rows += [(name, c, "missing") for c in cols if c not in present]
        rows += [(name, c, "unexpected") for c in present if c not in cols]
    return spark.createDataFrame(rows, "table_name string, column string, problem string")


# Primary keys and NOT NULL rules of the published tables.
PRIMARY_KEYS = {
    "dim_date": "date_key", "dim_customer": "customer_id", "dim_product": "product_id",
    "dim_carrier": "carrier_id", "dim_warehouse": "warehouse_id", "fact_orders": "order_id",
}
NOT_NULL = {
    "dim_date": ("date", "year", "quarter", "month", "month_name", "month_abbr", "week", "day_of_month",
                 "day_of_week", "day_name", "is_weekend", "year_month", "year_quarter"),
    "dim_customer": ("customer_segment", "industry", "country", "region"),
    "dim_product": ("product_name", "category", "subcategory"),
    "dim_carrier": ("carrier_name", "carrier_type", "service_level"),
    "dim_warehouse": ("warehouse_name", "city", "region", "country"),
    "fact_orders": ("customer_id", "carrier_id", "warehouse_id", "order_date_key", "order_date", "order_year",
                    "order_month", "order_quarter", "order_year_month", "region", "country", "order_status",
                    "priority_level", "order_value", "shipping_cost", "delay_days", "is_late", "lead_time_days"),
}
# Foreign keys of the fact: column -> (dimension, key).
FOREIGN_KEYS = {
    "customer_id": ("dim_customer", "customer_id"),
    "carrier_id": ("dim_carrier", "carrier_id"),
    "warehouse_id": ("dim_warehouse", "warehouse_id"),
    "main_product_id": ("dim_product", "product_id"),
    "order_date_key": ("dim_date", "date_key"),
    "expected_date_key": ("dim_date", "date_key"),
    "actual_date_key": ("dim_date", "date_key"),
}


def _value_rules():
    return {
        "order_value_non_negative": F.col("order_value") < 0,
        "shipping_cost_non_negative": F.col("shipping_cost") < 0,
        "is_late_flag": ~F.col("is_late").isin(0, 1),
        "order_status_domain": ~F.col("order_status").isin(list(config.ORDER_STATUSES)),
        "priority_level_domain": ~F.col("priority_level").isin(list(config.PRIORITY_LEVELS)),
        "delivery_not_before_order": F.col("actual_delivery_date") < F.col("order_date"),
        "total_items_positive": F.col("total_items") <= 0,
    }


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of primary keys, NOT NULL rules, the fact's foreign
    keys and value rules, one row per (table_name, constraint).

    The fact is checked in one pass: each dimension's key set is left-joined
    as a flag (the small dimensions broadcast), then every rule is a
    ``count_if`` of the same aggregate.  A NULL foreign key is not a
    violation; it is what the NOT NULL rules count.
    """
    parts = []
    for name, key in PRIMARY_KEYS.items():
        df = tables[name]
        dup = duplicate_counts(df.select(key), [key]).select(F.col("duplicates").alias("violations"))
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(f"primary_key:{key}").alias("constraint"),
                                F.lit("primary_key").alias("kind"), "violations"))
        nn = [c for c in (key,) + tuple(NOT_NULL[name]) if c in df.columns]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
        parts.append(counts.unpivot([], nn, "constraint", "violations").select(
            F.lit(name).alias("table_name"), F.concat(F.lit("not_null:"), F.col("constraint")).alias("constraint"),
            F.lit("not_null").alias("kind"), "violations"))
    fact = tables["fact_orders"]
    flagged = fact
    for col, (dim, key) in FOREIGN_KEYS.items():
        keys = tables[dim].select(F.col(key).alias(col)).distinct().withColumn(f"__has_{col}", F.lit(True))
        keys = keys if dim in ("dim_customer", "dim_product") else F.broadcast(keys)
        flagged = flagged.join(keys, col, "left")
    checks = {f"foreign_key:{c}->{d}.{k}": F.col(c).isNotNull() & F.col(f"__has_{c}").isNull()
              for c, (d, k) in FOREIGN_KEYS.items()}
    checks.update({f"value:{n}": c for n, c in _value_rules().items()})
    counts = flagged.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    parts.append(counts.unpivot([], [F.col(_q(n)) for n in checks], "constraint", "violations").select(
        F.lit("fact_orders").alias("table_name"), "constraint",
        F.split(F.col("constraint"), ":")[0].alias("kind"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("long"))


def rejected_order_rows(raw: DataFrame) -> DataFrame:
    """Raw order records that cleaning does not keep, with the first reason
    that applies, and repeated copies of kept records.

    Records are reduced to one row per record_no (copies share it), then
    ranked within their order id; records without an order id need no
    ranking and are labelled directly, so they never gather in one task."""
    recs = raw.groupBy("record_no").agg(F.count(F.lit(1)).alias("copies"),
                                        F.first("order_id", ignorenulls=False).alias("order_id"),
                                        F.first("order_date", ignorenulls=False).alias("order_date"))
    missing = recs.filter(F.col("order_id").isNull()).withColumn("reason", F.lit("missing_order_id"))
    firsts = (recs.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.min("record_no").alias("_first")))
    keyed = recs.filter(F.col("order_id").isNotNull()).join(firsts, "order_id")
    reason = (F.when(F.col("record_no") > F.col("_first"), F.lit("superseded"))
              .when(parse_iso_date("order_date").isNull(), F.lit("bad_order_date"))
              .when(F.col("copies") > 1, F.lit("repeated_copy")))
    keyed = keyed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return (missing.select("record_no", "order_id", "reason", "copies")
            .unionByName(keyed.select("record_no", "order_id", "reason", "copies"))
            .orderBy("record_no"))


def inject_defects(df: DataFrame, key: str, null_cols: Sequence[str] = (), outlier_col: str | None = None,
                   null_rate: float = 0.03, outlier_rate: float = 0.001, duplicate_rate: float = 0.005,
                   outlier_range: tuple[float, float] = (8000.0, 15000.0), seed: int = 42) -> DataFrame:
    """Dirty a table to exercise the cleaning steps: NULLs in chosen
    columns, outliers in one column (also where it became NULL) and repeated
    records.

    Each choice is a hash of the record's key and the seed, so rows that
    share a key stay whole copies and the same input gets the same defects,
    whatever its order or partitioning.  A chosen record is repeated once,
    however many copies it has."""
    def u(tag: str) -> Column:
        h = F.xxhash64(F.col(key).cast("string"), F.lit(f"{seed}:{tag}"))
        return F.pmod(h, F.lit(1 << 40)) / F.lit(float(1 << 40))

    changed = {c: F.when(u("null:" + c) >= null_rate, F.col(c)) for c in null_cols}
    if outlier_col is not None:
        low, high = outlier_range
        value = F.round(F.lit(low) + u("outlier-value") * F.lit(high - low), 2)
        changed[outlier_col] = F.when(u("outlier") < outlier_rate, value).otherwise(
            changed.get(outlier_col, F.col(outlier_col)))
    dirty = df.withColumns(changed) if changed else df
    return dirty.unionByName(dirty.filter(u("duplicate") < duplicate_rate).dropDuplicates([key]))
