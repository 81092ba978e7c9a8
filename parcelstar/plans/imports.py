"""Import of the raw tables from CSV extracts.

Every field is looked at twice, as it stands in the file and as a value of
its column's type, which tells a missing value from one that can't be read.
Both are counted while the typed table is written, so each extract is read
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelstar.plans.jobs import write_parquet
from parcelstar.plans.versions import complete_version, current_version_dir, new_version_dir
from parcelstar.sources.schemas import IMPORTED_SCHEMAS
from parcelstar.sources.tables import is_missing, read_csv_fields, typed_field


def import_tables(spark: SparkSession, csv_dir: str, dest: str) -> DataFrame:
    """Write the six tables of ``csv_dir`` (``<table>.csv``, each a file or a
    folder of part files) typed under ``dest``, and report their faults.

    Returns ``table_name``, ``column_name``, ``rows``, ``missing`` (empty or a
    word for no value) and ``unparseable`` (anything else that doesn't fit the
    type); both kinds are NULL in the written table.  All extracts are checked
    for their files and columns before the first is written.  Readers see the
    new tables together, through :func:`imported_table`, once the last is
    whole; until then they see those of the import before."""
    extracts = {name: read_csv_fields(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema) for name, schema in IMPORTED_SCHEMAS.items()}
    root = new_version_dir(dest)
    report = []
    for name, fields in extracts.items():
        schema = IMPORTED_SCHEMAS[name]
        both = fields.select(*(F.struct(is_missing(F.col(f.name)).alias("missing"), typed_field(F.col(f.name), f.dataType).alias("value"))
                               .alias(f.name) for f in schema.fields))
        missing = {c: F.count_if(F.col(f"{c}.missing")) for c in both.columns}
        unparseable = {c: F.count_if(~F.col(f"{c}.missing") & F.col(f"{c}.value").isNull()) for c in both.columns}
        seen = Observation()
        counted = both.observe(seen, F.count(F.lit(1)).alias("rows"), *(n.alias(f"missing {c}") for c, n in missing.items()),
                               *(n.alias(f"unparseable {c}") for c, n in unparseable.items()))
        write_parquet(counted.select(*(F.when(~F.col(f"{c}.missing"), F.col(f"{c}.value")).alias(c) for c in both.columns)), f"{root}/{name}")
        counts = seen.get
        report += [(name, c, counts["rows"], counts[f"missing {c}"], counts[f"unparseable {c}"]) for c in both.columns]
    complete_version(spark, root)
    return spark.createDataFrame(report, "table_name string, column_name string, rows bigint, missing bigint, unparseable bigint")


def imported_table(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """A table of the latest complete import."""
    return spark.read.schema(IMPORTED_SCHEMAS[name]).parquet(f"{current_version_dir(spark, dest)}/{name}")
