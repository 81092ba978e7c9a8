"""Documents dealt to shards of near equal size, copies kept together.

Equal texts must share a shard, so the unit that moves is a cell of the text
hash, which holds all copies of a text.  There are 65,536 cells however many
documents there are; their sizes go to the driver, where the smallest
capacity that lets contiguous runs of cells fill the shards is found by
binary search.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.llm.staging import staged

CELLS = 1 << 16
SLICES = 1 << 10


def cut_points(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where to cut an ordered list of sizes into ``shards`` contiguous runs
    so that the largest run is as small as possible.

    Binary search finds the smallest capacity under which greedy filling
    needs no more than ``shards`` runs.  Each cut then goes as near to an
    even split of what is left as that capacity allows on both sides."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    reach = lambda at, room: int(np.searchsorted(ends, ends[at] + room, "right")) - 1
    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        room, at = (low + high) // 2, 0
        for _ in range(shards):
            at = reach(at, room)
        low, high = (low, room) if at == len(sizes) else (room + 1, high)
    earliest = [len(sizes)]  # from the end: a cut before this leaves too much for the later shards
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low, "left")))
    cuts = [0]
    for left in range(shards, 1, -1):
        fair = ends[cuts[-1]] + (ends[-1] - ends[cuts[-1]]) / left
        near = int(np.searchsorted(ends, fair))
        near -= near > cuts[-1] and fair - ends[near - 1] < ends[near] - fair
        cuts.append(min(max(near, earliest[left - 1], cuts[-1]), reach(cuts[-1], low)))
    return np.array([*cuts[1:], len(sizes)])


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1.  Shards are numbered from 0
    and hold near equal bytes, as far as the largest group of equal texts
    allows; slots number a shard's rows from 0 without gaps.  NULL texts
    count as empty.  Rows may repeat, ids may be NULL, and other columns are
    ignored."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
        F.pmod(F.xxhash64(id_col, text), F.lit(SLICES)).cast("int").alias("slice")), "shard-sizes")
    cells = rows.groupBy("cell").agg(F.sum("size").alias("bytes")).toPandas()  # CELLS rows at most
    cells = cells.sort_values(["bytes", "cell"], ascending=[False, True])  # large ones first, small ones even out
    cells["shard"] = np.searchsorted(cut_points(cells["bytes"].to_numpy(np.int64), shards), np.arange(len(cells)), "right")
    places = spark.createDataFrame(cells[["cell", "shard"]], "cell int, shard int")
    placed = rows.join(F.broadcast(places), "cell")
    counts = placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))  # SLICES rows a shard at most
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "slice").orderBy("id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(within) - 1).join(first, ["shard", "slice"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))
