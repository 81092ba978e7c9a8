"""What lies ahead: expected orders, the risk of a late delivery, and what
recommended actions would change.

Forecasts and actions add the fact up first, to a row per warehouse and
month, or per carrier and priority level, and work on those few rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions import aggregates as A
from parcelstar.functions.numeric import MONEY, pct

# --------------------------------------------------------------------------
# Expected orders
# --------------------------------------------------------------------------


def warehouse_order_forecast(fact: DataFrame, cutoff: str, months: int = 6) -> DataFrame:
    """Orders that each warehouse will get in each of the ``months`` calendar
    months from ``cutoff`` (the first day of a month) on, beside those it got.

    A forecast is the warehouse's monthly mean of the last twelve months, times
    how much busier the same calendar month was for all warehouses together,
    times their growth over the year before.  Taking season and growth from all
    warehouses keeps the chance of a small one out of its forecast.  Months
    before the first order don't count in a mean; without two years of orders
    there is no growth, without a year's no season for unseen months."""
    first = F.lit(cutoff).cast("date")
    ago = F.floor(F.months_between(first, F.trunc("order_date", "month"))).cast("int")  # 1 for the last month before the cutoff
    counts = fact.groupBy("warehouse_id", ago.alias("ago")).agg(A.orders().alias("n"))
    past = counts.where("ago > 0")
    known = past.agg(F.least(F.max("ago"), F.lit(12)).alias("span"), F.max("ago").alias("age"))
    recent = F.sum(F.when(F.col("ago") <= 12, F.col("n")))
    levels = past.groupBy("warehouse_id").agg(F.coalesce(recent, F.lit(0)).alias("recent")).crossJoin(F.broadcast(known)).select(
        "warehouse_id", (F.col("recent") / F.col("span")).alias("level"))
    overall = past.crossJoin(F.broadcast(known)).groupBy("span", "age").agg(
        recent.alias("recent"), F.sum(F.when(F.col("ago").between(13, 24), F.col("n"))).alias("before"))
    growth = overall.select("span", F.col("recent").alias("total"),
                            F.when(F.col("age") >= 24, F.try_divide("recent", "before")).otherwise(1.0).alias("growth"))
    season = past.where("ago <= 12").groupBy((12 - F.col("ago")).alias("place")).agg(F.sum("n").alias("n"))  # 0 for the cutoff's month a year ago
    spark = fact.sparkSession
    ahead = spark.range(months).select(F.col("id").cast("int").alias("ahead"), (F.col("id") % 12).cast("int").alias("place"))
    shape = ahead.join(season, "place", "left").crossJoin(growth).select(
        "ahead", (F.coalesce(F.try_divide(F.col("n") * F.col("span"), "total"), F.lit(1.0))
                  * F.pow("growth", F.floor(F.col("ahead") / 12) + 1)).alias("factor"))
    actual = counts.where("ago <= 0").select("warehouse_id", (-F.col("ago")).alias("ahead"), F.col("n").alias("actual_orders"))
    rows = levels.crossJoin(F.broadcast(shape)).alias("f").join(
        actual.alias("a"), F.col("f.warehouse_id").eqNullSafe(F.col("a.warehouse_id")) & (F.col("f.ahead") == F.col("a.ahead")), "left")
    return rows.select("f.warehouse_id", F.date_format(F.add_months(first, F.col("f.ahead")), "yyyy-MM").alias("year_month"),
                       (F.col("level") * F.col("factor")).alias("forecast_orders"),
                       F.coalesce("actual_orders", F.lit(0)).cast("long").alias("actual_orders")).orderBy("warehouse_id", "year_month")


# --------------------------------------------------------------------------
# Risk of a late delivery
# --------------------------------------------------------------------------

KNOWN_WHEN_PLACED = ("carrier_id", "warehouse_id", "priority_level", "calendar_month")


def _placed(fact: DataFrame) -> DataFrame:
    return fact.select("order_id", "is_late", *(F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in KNOWN_WHEN_PLACED[:-1]),
                       F.col("order_month").cast("string").alias("calendar_month"))


def learn_late_risk(fact: DataFrame, delivered_before: str, path: str) -> None:
    """Learn from the orders delivered before a day how likely one is to be
    late, and save the model at ``path``, where there must be none yet.

    It is a logistic regression on what is known when an order is placed:
    carrier, warehouse, priority level and calendar month."""
    past = _placed(fact.where(F.col("actual_delivery_date") < F.lit(delivered_before).cast("date")))
    names = list(KNOWN_WHEN_PLACED)
    Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=[f"{c}_no" for c in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_no" for c in names], outputCols=[f"{c}_is" for c in names], dropLast=False),
        VectorAssembler(inputCols=[f"{c}_is" for c in names], outputCol="features"),
        LogisticRegression(labelCol="is_late", regParam=0.001, maxIter=50),
    ]).fit(past).save(path)


def late_risk_scores(fact: DataFrame, placed_from: str, path: str) -> DataFrame:
    """The risk of a late delivery of each order placed from a day on, by the
    saved model.  Carriers and warehouses that it doesn't know count as none."""
    new = _placed(fact.where(F.col("order_date") >= F.lit(placed_from).cast("date")))
    scored = PipelineModel.load(path).transform(new)
    return scored.select("order_id", F.get(vector_to_array("probability"), F.lit(1)).alias("late_probability"), "is_late")


# --------------------------------------------------------------------------
# Recommended actions
# --------------------------------------------------------------------------

def recommended_actions_impact(fact: DataFrame, dim_carrier: DataFrame, unreliable_pct: float = 25, reliable_pct: float = 10,
                               minimum_value: float = 50) -> DataFrame:
    """What each of three actions alone would do to the late rate and the mean
    shipping cost ratio.

    ``reliable_carriers`` moves the orders of carriers above ``unreliable_pct``
    late to those below ``reliable_pct``; ``standard_service`` moves urgent orders
    from Economy to Standard service; ``minimum_order_value`` drops small orders.
    A moved order takes the means of the target carriers' orders of its priority
    level, and stays where there are none."""
    small = F.coalesce(F.col("order_value") < minimum_value, F.lit(False))
    groups = fact.groupBy("carrier_id", "priority_level", small.alias("small")).agg(
        A.orders().alias("n"), A.late().alias("late"), F.sum(F.col("shipping_cost_ratio").cast(MONEY)).cast("double").alias("ratio"),
        F.count("shipping_cost_ratio").alias("rated"))
    rates = fact.groupBy("carrier_id").agg(A.late_rate().alias("late_rate"))
    carriers = dim_carrier.select("carrier_id", "service_level").join(F.broadcast(rates), "carrier_id")
    groups = groups.join(F.broadcast(carriers), "carrier_id", "left").withColumn("ratio", F.coalesce("ratio", F.lit(0.0)))
    urgent = F.col("priority_level").isin("High", "Critical")
    moves = {
        "reliable_carriers": (F.col("late_rate") > unreliable_pct, F.col("late_rate") < reliable_pct),
        "standard_service": (urgent & (F.col("service_level") == "Economy"), F.col("service_level") == "Standard"),
    }
    actions = F.explode(F.array(*(F.struct(F.lit(name).alias("action"), F.coalesce(a, F.lit(False)).alias("leaves"), F.coalesce(b, F.lit(False)).alias("target"))
                                  for name, (a, b) in (moves | {"minimum_order_value": (F.col("small"), F.lit(False))}).items())))
    rows = groups.select("priority_level", "n", "late", "ratio", "rated", actions.alias("a")).select("*", "a.*")
    total = lambda c, where=None: F.coalesce(F.sum(F.when(where, F.col(c)) if where is not None else F.col(c)), F.lit(0))
    measures = ("n", "late", "ratio", "rated")
    level = rows.groupBy("action", "priority_level").agg(
        *(total(c).alias(c) for c in measures), *(total(c, F.col("leaves")).alias(f"gone_{c}") for c in measures),
        *(total(c, F.col("target")).alias(f"there_{c}") for c in measures))
    dropped, moved = F.col("action") == "minimum_order_value", F.col("there_n") > 0
    gone = {c: F.when(dropped | moved, F.col(f"gone_{c}")).otherwise(0) for c in measures}
    arrive = F.when(moved & ~dropped, F.col("gone_n")).otherwise(0)
    mean_ratio = F.try_divide("there_ratio", "there_rated")
    after = {"n": arrive, "late": arrive * F.coalesce(F.try_divide("there_late", "there_n"), F.lit(0.0)),
             "ratio": arrive * F.coalesce(mean_ratio, F.lit(0.0)), "rated": F.when(mean_ratio.isNotNull(), arrive).otherwise(0)}
    sums = level.groupBy("action").agg(F.sum(gone["n"]).cast("long").alias("affected_orders"), *(F.sum(c).alias(c) for c in measures),
                                       *(F.sum(F.col(c) - gone[c] + after[c]).alias(f"new_{c}") for c in measures))
    return sums.select("action", "affected_orders", pct("late", "n").alias("late_rate_pct"), pct("new_late", "new_n").alias("new_late_rate_pct"),
                       pct("ratio", "rated").alias("shipping_ratio_pct"), pct("new_ratio", "new_rated").alias("new_shipping_ratio_pct")).orderBy("action")
