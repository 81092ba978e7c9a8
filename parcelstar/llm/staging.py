"""Intermediate results as written tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelstar.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once and read back.

    It cuts the lineage, so a lost executor costs a read and not the work
    before it, and gives the planner the true size of the table."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
