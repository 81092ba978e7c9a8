"""Exact quantiles equal Spark's percentile on made-up values, including
ties, negative values, a single value and NULL group keys, from rows and
from counted values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelstar.operators.quantiles import exact_quantiles

QS = [0.0, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]


@pytest.mark.parametrize("values", [
    [5.0], [1.0, 2.0], [3.0, 3.0, 3.0, 7.0], [-4.5, -1.0, 0.0, 0.0, 2.25, 1e6],
    [float(i % 17) * 1.37 for i in range(500)],
])
def test_matches_percentile(spark, values):
    df = spark.createDataFrame([(("a" if i % 3 else None), v) for i, v in enumerate(values)] + [("b", None)],
                               "g string, v double")
    counted = df.groupBy("g", "v").agg(F.count("*").alias("n"))
    for rows, by, count in ((df, [], None), (df, ["g"], None), (counted, ["g"], "n")):
        got = {tuple(r[k] for k in by): [r[f"q{i}"] for i in range(len(QS))]
               for r in exact_quantiles(rows, "v", QS, by, count).collect()}
        want = {tuple(r[k] for k in by): list(r.p) for r in
                df.filter(F.col("v").isNotNull()).groupBy(*by).agg(F.percentile("v", QS).alias("p")).collect()}
        assert got == want
