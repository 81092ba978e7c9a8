"""Readers for the raw inputs: Parquet (the default) and header CSV files.

A source folder holds one dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Every table is cast to an explicit
schema after its column names are normalized.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, FloatType, NumericType, StringType, StructType

from parcelstar.functions.dates import parse_iso_date
from parcelstar.functions.numeric import nan_to_null, parse_number
from parcelstar.sources.schemas import RAW_SCHEMAS

# CSV fields that stand for a missing value.
MISSING_FIELDS = ("", "#N/A", "#NA", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def normalize_column_name(name: str) -> str:
    """Strip and lowercase a header; each run of whitespace or hyphens
    becomes one underscore (``" Shipping - Cost "`` -> ``shipping_cost``)."""
    return re.sub(r"[\s\-]+", "_", name.strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_column_name`."""
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types.
    Floating NaN becomes NULL."""
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def require_columns(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """``df``, or an error that names the schema's columns it lacks."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return df


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset, normalize its names and cast its columns to
    the schema; a missing column fails."""
    return conform(require_columns(normalize_columns(spark.read.parquet(path)), schema, path), schema)


def read_csv_fields(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The fields of a UTF-8 CSV with a header as they stand there, all text,
    under normalized names and in the schema's order.

    Quoted fields may hold commas, quotes and line breaks.  A missing file or
    column fails.  Large files are read in parts by several tasks, except where
    a field holds a line break: there, a part can't tell where a row starts."""
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", not one_row_a_line(spark, path))
           .option("encoding", "UTF-8").csv(path))
    return require_columns(normalize_columns(raw), schema, path).select(*(f"`{f.name}`" for f in schema.fields))


def one_row_a_line(spark: SparkSession, path: str) -> bool:
    """Whether every row of a CSV stands in one line: no line has an open quote
    or a single carriage return, and none holds blanks only."""
    line = F.regexp_replace("value", r"\r\z", "")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    other = (quotes % 2 == 1) | line.contains("\r") | line.rlike(r"\A\s+\z")
    return not spark.read.option("lineSep", "\n").text(path).agg(F.bool_or(other)).first()[0]


def is_missing(field: Column) -> Column:
    """Whether a CSV field stands for a missing value."""
    return field.isNull() | field.isin(*MISSING_FIELDS)


def typed_field(field: Column, dtype: DataType) -> Column:
    """A text field as a value of ``dtype``, NULL where it doesn't fit.
    Text is kept as it is, a date must be a valid ``yyyy-MM-dd``."""
    if isinstance(dtype, StringType):
        return field
    if isinstance(dtype, DateType):
        return parse_iso_date(field)
    if isinstance(dtype, NumericType):
        return parse_number(field, dtype.simpleString())
    return F.when(field.rlike(r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}"), field.try_cast(dtype))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV typed by ``schema``; missing fields and those that don't
    fit their type are NULL."""
    fields = read_csv_fields(spark, path, schema)
    return fields.select(*(F.when(~is_missing(F.col(f.name)), typed_field(F.col(f.name), f.dataType)).alias(f.name)
                           for f in schema.fields))


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV part files with a header, replacing what was there."""
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


@dataclass
class RawTables:
    """Lazy access to the six raw inputs of one source folder."""

    spark: SparkSession
    source_dir: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = RAW_SCHEMAS[name]
            if self.fmt == "parquet":
                df = read_parquet(self.spark, table_path(self.source_dir, name), schema)
            elif self.fmt == "csv":
                df = read_csv(self.spark, f"{self.source_dir.rstrip('/')}/{name}.csv", schema)
            else:
                raise ValueError(f"unknown format {self.fmt!r}")
            self._cache[name] = df
        return self._cache[name]

    def with_table(self, name: str, rows: DataFrame) -> RawTables:
        """The same inputs with ``rows`` for one of them."""
        return RawTables(self.spark, self.source_dir, self.fmt, {**self._cache, name: conform(rows, RAW_SCHEMAS[name])})

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def carriers(self) -> DataFrame:
        return self.table("carriers")

    @property
    def warehouses(self) -> DataFrame:
        return self.table("warehouses")
