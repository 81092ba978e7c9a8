"""Lines that many documents repeat, removed from all but one of them.

Only hashes of lines are shuffled.  They are partitioned by range and sorted,
so the rows of one line follow each other from the largest id down: the first
document keeps the line, the later ones may lose it.  A line that fills more
than its share of a range is dealt out over several, whose counts are then
added up in a small table.  The decision comes back to each document as a
bitmap of 64 lines a number, instead of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.llm.staging import staged

MIN_CHARS = 20
MIN_DOCS = 3
# Lines that occur more often than this are dealt out over several ranges.
# The MAX_SPLIT_LINES most frequent are looked at; any other line makes up
# less than one in MAX_SPLIT_LINES of all.
ROWS_PER_SPLIT = 100_000
MAX_SPLIT_LINES = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(line: Column) -> Column:
    """The line without outer white space, A-Z lower-cased.  ``lower`` also
    turns other letters, so it serves only lines that have none."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _ranged(lines: DataFrame) -> DataFrame:
    """``lines`` in ranges of (hash, split), with the number of ids that hold
    the line in its split (``n_docs``), the largest of them (``keeper``) and
    the line's number of splits."""
    frequent = lines.agg(F.expr(f"approx_top_k(h1, {MAX_SPLIT_LINES}, {4 * MAX_SPLIT_LINES})").alias("top")).select(
        F.inline("top")).where(F.col("count") > ROWS_PER_SPLIT)
    splits = frequent.select(F.col("item").alias("h1"), F.ceil(F.col("count") / ROWS_PER_SPLIT).cast("int").alias("splits"))
    dealt = lines.join(F.broadcast(splits), "h1", "left").withColumn("splits", F.coalesce("splits", F.lit(1))).withColumn(
        "split", F.pmod(F.xxhash64("id"), F.col("splits")))
    line = Window.partitionBy("h1", "h2", "split")  # the ranges keep these together, so nothing moves again
    from_largest = line.orderBy(F.desc_nulls_last("id"))
    return (dealt.repartitionByRange("h1", "h2", "split")
            .withColumns({"keeper": F.first("id").over(from_largest), "nth": F.dense_rank().over(from_largest)})
            .withColumn("n_docs", F.max(F.when(F.col("id").isNotNull(), F.col("nth"))).over(line)))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(id, text_hash, kept)`` for the documents that lose lines.

    Bit ``i % 64`` of ``kept[i / 64]`` is set when line ``i`` stays; lines
    after the last number all stay.  A line goes if its key has at least
    ``min_chars`` characters, at least ``min_docs`` ids hold it, and a
    larger id holds it too."""
    keyed = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.posexplode(F.transform(_lines(F.col(text_col)), _key)).alias("line", "key"),
    ).where(F.length("key") >= min_chars)
    lines = staged(keyed.select("id", "text_hash", "line", F.xxhash64("key").alias("h1"),
                                F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    goes = (F.col("n_docs") >= min_docs) & (F.col("id").isNull() | (F.col("id") < F.col("keeper")))
    open_or_gone = staged(_ranged(lines).where((F.col("splits") > 1) | goes), "repeated-lines")
    totals = (open_or_gone.where("splits > 1").groupBy("h1", "h2", "split").agg(F.max("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
              .groupBy("h1", "h2").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")))
    split = open_or_gone.where("splits > 1").drop("n_docs", "keeper").join(F.broadcast(totals), ["h1", "h2"]).where(goes)  # at most MAX_SPLIT_LINES
    gone = open_or_gone.where("splits = 1").select("id", "text_hash", "line").union(split.select("id", "text_hash", "line"))
    word = F.expr("line div 64").cast("int")
    words = gone.groupBy("id", "text_hash", word.alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, line % 64)"))).alias("bits"))
    sparse = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return (words.groupBy("id", "text_hash").agg(sparse.alias("bits"), F.max("word").alias("last"))
            .select("id", "text_hash", F.expr(
                "transform(sequence(0, last), w -> coalesce(element_at(bits, w), -1L))").alias("kept")))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines that larger ids repeat.

    Returns ``document`` (the input row with its new text), ``n_lines``
    (before) and ``n_dropped``.  A line stays, each time it occurs, in the
    largest id that holds it.  Documents without dropped lines keep their
    text as it is; a NULL text has one empty line and becomes empty.  NULL
    ids don't count as documents and never keep a repeated line.  Rows that
    repeat an id count once."""
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars, min_docs)
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64(text_col).alias("row_hash"))
    own = F.col(f"document.`{id_col}`")
    joined = rows.join(bitmaps, own.eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")), "left")
    text = F.col(f"document.`{text_col}`")
    lines = _lines(text)
    word = lambda i: F.get("kept", F.shiftright(i, 6))
    stays = lambda line, i: F.coalesce(F.getbit(word(i), i % 64), F.lit(1)) == 1
    kept = F.when(F.col("kept").isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.filter(lines, stays), "\n"))
    n_dropped = F.aggregate(F.coalesce("kept", F.array().cast("array<long>")), F.lit(0).cast("long"),
                            lambda n, bits: n + 64 - F.bit_count(bits))
    return joined.select(F.col("document").withField(f"`{text_col}`", kept).alias("document"),
                         F.size(lines).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))
