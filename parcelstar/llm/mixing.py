"""A training mix of sources by target weights.

Each source gets a budget of words and fills it with whole passes over its
documents and one partial pass in random order.  The order comes from a hash
of the document id, so a partial pass is a threshold on that hash: finding
it needs sums per hash range and the documents of one range, and applying it
needs no shuffle of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.llm.staging import staged

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
WORD = r"[^\x20\x09-\x0D]+"
KEY_BITS, RANGE_BITS = 62, 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _random_key(id_col: str, seed: int) -> Column:
    """A random-looking number of ``KEY_BITS`` bits that depends on the id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 64 - KEY_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source,
    source_size)`` per source.

    Sources in order of their names (NULL last) weigh ``weights``, repeating,
    and share ``total_share`` of all words.  No target exceeds ``max_epochs``
    times its source's size; what is above goes to the others by weight.
    Sources that reach that limit first when a common level rises are those
    with the smallest limit per weight, which settles in one ordered pass
    whom the level leaves behind."""
    every, by_name = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit, weight = F.col("limit"), F.col("weight")
    before = Window.partitionBy(F.lit(0)).orderBy(limit / weight, F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    ahead = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    total = F.sum("source_size").over(every) * total_share
    level = (total - ahead(limit)) / (F.sum(weight).over(every) - ahead(weight))
    full = F.col("full")
    rest = F.sum(F.when(full, 0.0).otherwise(weight)).over(every)
    shared = (total - F.sum(F.when(full, limit).otherwise(0.0)).over(every)) / F.when(rest > 0, rest) * weight
    return (sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
            .withColumn("limit", F.col("source_size") * float(max_epochs))
            .withColumn("full", limit / weight <= level)
            .select("source", "source_size", F.when(full, limit).otherwise(shared).alias("target")))


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes, the largest key that the partial pass takes
    whole, and the key after it with the share that still fits."""
    shift = KEY_BITS - RANGE_BITS
    part = F.shiftright("key", shift)
    budget = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                .otherwise(0)).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    upto = Window.partitionBy("source").orderBy("part")
    ranges = sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words")).withColumn(
        "end", F.sum("words").over(upto)).withColumn("begin", F.col("end") - F.col("words"))
    budget = budget.withColumnRenamed("source", "of")
    edge = staged(ranges.join(budget, F.col("source").eqNullSafe(F.col("of")))
                  .where("begin < rest AND rest <= end").select("of", "part", "begin", "rest"), "mix-ranges")
    inside = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    alike = F.sum("size").over(Window.partitionBy("source", "key"))  # rows that repeat an id share a key
    upto, rest = F.col("upto"), F.col("rest")
    last = (sizes.withColumn("in_part", part)
            .join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("in_part") == F.col("part")))
            .withColumns({"upto": F.col("begin") + F.sum("size").over(inside), "alike": alike})
            .groupBy("source").agg(
                F.max(F.when(upto <= rest, F.col("key"))).alias("key"), F.first("part").alias("part"),
                F.min(F.when(upto > rest, F.struct("key", (1 - (upto - rest) / F.col("alike")).alias("share")))).alias("edge"))
            .select(F.col("source").alias("cut_of"), "edge", F.coalesce("key", F.shiftleft("part", shift) - 1).alias("last_key")))
    return budget.join(last, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
        "of", "source_size", "target", F.col("epochs").cast("int").alias("epochs"),
        F.coalesce("last_key", F.lit(-1)).alias("last_key"), F.col("edge.key").alias("edge_key"), F.col("edge.share").alias("edge_share"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    Returns ``document`` (the input row), ``source_size``, ``target`` (both
    in words, of its source), ``copies`` and ``share``: how often the mix
    takes it whole, and which part it takes besides.  Only the document on
    the edge of its source's budget has a share above 0.  Reruns
    give the same mix.  NULL is a source of its own; texts that are NULL or
    empty have no words and follow their key; rows that repeat an id go
    together."""
    sizes = staged(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                               _random_key(id_col, seed).alias("key")), "mix-sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total_share, max_epochs)
    cuts = staged(_cuts(sizes, staged(targets, "mix-targets")), "mix-cuts")  # a row a source: Spark sees how small it is
    rows = docs.select(F.struct("*").alias("document"), _random_key(id_col, seed).alias("key"),
                       F.col(source_col).alias("own_source"))
    copies = F.col("epochs") + (F.col("key") <= F.col("last_key")).cast("int")
    return rows.join(cuts, F.col("own_source").eqNullSafe(F.col("of"))).select(
        "document", "source_size", "target", copies.alias("copies"),
        F.when(F.col("key") == F.col("edge_key"), F.col("edge_share")).otherwise(0.0).alias("share"))
