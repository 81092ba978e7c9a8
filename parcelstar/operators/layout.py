"""How rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def spread(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Deal ``df`` out by ``cols`` over all shuffle partitions.

    Spark joins partitions that look small once they are shuffled.  A step
    that holds its rows in memory several times over, sorted and in groups,
    needs them as small as they were."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)
