"""Cleaning of raw order headers and order lines.

``clean_orders`` and ``clean_order_lines`` compose the single-purpose steps
below in a fixed order.  Order matters: the imputed carrier feeds the cost
medians, and the imputed, rounded costs feed the outlier statistics, which
are computed over every kept record, including those dropped at the end.

The orders are read once for all statistics: how often each cost occurs
with each carrier.  Every step that needs a statistic takes it from that
small table and is then applied to the table as well as to the orders, so
the next statistic sees what the step did.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar import config
from parcelstar.functions.dates import parse_iso_date
from parcelstar.functions.labels import normalize_category
from parcelstar.functions.numeric import r2, r4, safe_ratio
from parcelstar.operators.quantiles import exact_quantiles
from parcelstar.sources.schemas import CLEAN_ORDER_LINES, CLEAN_ORDERS
from parcelstar.sources.tables import normalize_columns

ORDER_DATE_COLUMNS = ("order_date", "expected_delivery_date", "actual_delivery_date")


def dedupe_by_key(df: DataFrame, keys: Sequence[str] | str, order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` of each key; NULL keys
    form one group.  Written as an aggregate, so each task reduces its rows
    before the shuffle and a hot key never lands whole in one task."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_by)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.`{c}`").alias(c) for c in others]).select(*df.columns)


Step = Callable[[DataFrame], DataFrame]
Stage = Callable[[DataFrame, str], DataFrame]


def count_values(df: DataFrame, *cols: str) -> DataFrame:
    """How often (``n``) each combination of values occurs."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def safe_parse_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse ``yyyy-MM-dd`` text columns to dates; anything else is NULL.
    Columns that are absent are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_iso_date(c) for c in present})


def impute_mode(counts: DataFrame, col: str, fallback: str) -> Step:
    """NULL ``col`` becomes its most frequent value (the smallest on ties),
    or ``fallback`` when every value is NULL."""
    top = (counts.filter(F.col(col).isNotNull()).groupBy(col).agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), col).first())
    return lambda df: df.withColumn(col, F.coalesce(F.col(col), F.lit(top[col] if top else fallback)))


def impute_from_column(df: DataFrame, col: str, source: str) -> DataFrame:
    """NULL ``col`` takes the value of ``source``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.col(source)))


def impute_group_median(counts: DataFrame, col: str, by: str, final_fill: float = 0.0,
                        stage: Stage | None = None) -> Step:
    """NULL ``col`` becomes the exact median of its ``by`` group; what is
    still NULL becomes the median of the column so filled, then
    ``final_fill``.

    The medians have a row per distinct ``by`` value.  ``stage`` writes them,
    so that the planner knows their size and, while it is small, sends them
    to the rows rather than all rows to few groups."""
    medians = exact_quantiles(counts, col, [0.5], by=[by], count="n").select(
        F.col(by).alias("_group_key"), F.col("q0").alias("_group_median"))
    if stage is not None:
        medians = stage(medians, f"{by}_medians")

    def by_group(df: DataFrame) -> DataFrame:
        return (df.join(medians, F.col(by).eqNullSafe(F.col("_group_key")), "left")
                .withColumn(col, F.coalesce(F.col(col), F.col("_group_median"))).drop("_group_key", "_group_median"))

    overall = exact_quantiles(by_group(counts), col, [0.5], count="n").first()
    fill = F.lit(float(overall.q0 if overall else final_fill))
    return lambda df: by_group(df).withColumn(col, F.coalesce(F.col(col), fill))


def zscore(col: str, mean: float, std: float) -> Column:
    """``|x - mean| / std`` (population std); NULL when std is 0."""
    return safe_ratio(F.abs(F.col(col) - F.lit(mean)), F.lit(std))


def cap_outliers(counts: DataFrame, col: str, threshold: float = config.OUTLIER_ZSCORE,
                 q: float = config.OUTLIER_CAP_QUANTILE) -> Step:
    """Replace values whose population z-score exceeds ``threshold`` (in
    either tail) with the interpolated ``q`` quantile of the column, rounded
    to 4 places.  A constant column flags nothing; unflagged values above the
    quantile stay as they are."""
    present, x, n = counts.filter(F.col(col).isNotNull()), F.col(col), F.col("n")
    total, mean, square = present.agg(F.sum(n), F.sum(x * n) / F.sum(n), F.sum(x * x * n) / F.sum(n)).first()
    if not total:
        return lambda df: df
    std = max(0.0, square - mean * mean) ** 0.5
    cap = exact_quantiles(present, col, [q], count="n").first().q0
    return lambda df: df.withColumn(
        col, F.when(zscore(col, mean, std) > F.lit(threshold), r4(F.lit(cap))).otherwise(F.col(col)))


def repair_delivery_dates(df: DataFrame, days: int = config.EARLY_DELIVERY_REPAIR_DAYS) -> DataFrame:
    """A delivery dated before its order becomes order date + ``days``."""
    actual, ordered = F.col("actual_delivery_date"), F.col("order_date")
    return df.withColumn("actual_delivery_date",
                         F.when(actual < ordered, F.date_add(ordered, days)).otherwise(actual))


def repair_negative_amounts(df: DataFrame) -> DataFrame:
    """Negative shipping cost becomes 0; negative order value its absolute."""
    cost, value = F.col("shipping_cost"), F.col("order_value")
    return df.withColumns({
        "shipping_cost": F.when(cost < 0, F.lit(0.0)).otherwise(cost),
        "order_value": F.when(value < 0, F.abs(value)).otherwise(value),
    })


def normalize_labels(df: DataFrame) -> DataFrame:
    """Trim and title-case status and priority; unknown or NULL labels
    become Delivered and Standard."""
    return df.withColumns({
        "order_status": normalize_category("order_status", config.ORDER_STATUSES, config.DEFAULT_STATUS),
        "priority_level": normalize_category("priority_level", config.PRIORITY_LEVELS, config.DEFAULT_PRIORITY),
    })


def drop_missing_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=list(cols))


def drop_orphans(lines: DataFrame, orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Keep the lines whose order is among ``orders`` (a semi join; no id
    list is ever collected)."""
    return lines.join(orders.select(key), key, "left_semi")


def keep_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every column is > 0; NULL drops the row."""
    cond = None
    for c in cols:
        cond = (F.col(c) > 0) if cond is None else cond & (F.col(c) > 0)
    return df.filter(F.coalesce(cond, F.lit(False)))


def reprice_lines(df: DataFrame) -> DataFrame:
    """Discount: NULL becomes 0, then clipped to [0, 1].  line_total is
    recomputed as quantity x unit_price x (1 - discount), rounded half-even
    to 2 places; the exported total is ignored."""
    discount = F.least(F.greatest(F.coalesce(F.col("discount"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return (df.withColumn("discount", discount)
            .withColumn("line_total", r2(F.col("quantity") * F.col("unit_price") * (F.lit(1.0) - F.col("discount")))))


def clean_orders(raw: DataFrame, stage: Stage | None = None) -> DataFrame:
    """One typed, repaired row per order from raw order header records.

    Steps: normalize names; keep the smallest record_no per order_id; parse
    dates; impute carrier (mode); impute the actual date from the expected
    one; impute cost (carrier median, then overall median, then 0); round
    cost; cap cost outliers; repair early deliveries and negative amounts;
    normalize status and priority; drop rows without id or order date.

    ``stage(table, name)``, when given, writes the deduplicated orders and
    the counts of their costs (for example as Parquet in the shared work
    folder, see :func:`parquet_stage`), so that the deduplication runs once
    and the statistics never read the orders again.
    """
    df = normalize_columns(raw)
    df = dedupe_by_key(df, "order_id", "record_no")
    df = df.drop("record_no", "extracted_at")
    df = safe_parse_dates(df, ORDER_DATE_COLUMNS)
    if stage is not None:
        df = stage(df, "orders_first")
    counts = count_values(df, "carrier_id", "shipping_cost")
    if stage is not None:
        counts = stage(counts, "order_costs")
    df = impute_from_column(df, "actual_delivery_date", "expected_delivery_date")
    for step in (
        lambda: impute_mode(counts, "carrier_id", config.FALLBACK_CARRIER),
        lambda: impute_group_median(counts, "shipping_cost", "carrier_id", stage=stage),
        lambda: lambda t: t.withColumn("shipping_cost", r2("shipping_cost")),
        lambda: cap_outliers(counts, "shipping_cost"),
    ):
        apply = step()
        df, counts = apply(df), apply(counts)
    df = repair_delivery_dates(df)
    df = repair_negative_amounts(df)
    df = normalize_labels(df)
    df = drop_missing_keys(df, ["order_id", "order_date"])
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_ORDERS.fields])


def parquet_stage(folder: str) -> Stage:
    """A ``stage`` for :func:`clean_orders` that writes each intermediate
    table under ``folder`` (replacing it) and reads it back."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return stage


def clean_order_lines(raw_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid, repriced lines of clean orders.

    Steps: normalize names; keep lines of clean orders; one row per
    order_line_id (rows sharing an id are copies, so they share their order);
    keep positive quantity and price; reprice; drop rows without line, order
    or product id.  Product ids unknown to the catalogue are kept.

    The lines are dealt out by order once: the search for their orders, the
    removal of copies and a later rollup by order all use that layout.
    """
    df = normalize_columns(raw_lines).repartition("order_id")
    df = drop_orphans(df, orders)
    df = df.dropDuplicates(["order_id", "order_line_id"])
    df = keep_positive(df, ["quantity", "unit_price"])
    df = reprice_lines(df)
    df = drop_missing_keys(df, ["order_line_id", "order_id", "product_id"])
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_ORDER_LINES.fields])
