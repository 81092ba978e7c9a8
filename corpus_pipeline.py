"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs,
source_dir)``, works on all rows its predecessor kept and returns the rows
that go on, with the columns of ``docs``; the last returns where each
tokenized piece lies in the training sequences.  ``run`` applies them to the
documents of a source folder and writes every result before the next step
reads it.

Columns other than ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
pass through unchanged.  Rows with NULL ids or texts go through every step;
rows that share an id and a text are judged alike, and stay or go together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.line_dedup import dedup_lines
from parcelstar.llm.mixing import mix_sources
from parcelstar.llm.packing import pack_documents
from parcelstar.llm.quality_rules import judge_quality
from parcelstar.llm.simhash import near_duplicates
from parcelstar.llm.staging import staged


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id and text hash are in ``gone``, a list
    that grows with ``docs`` and so is never sent whole to every executor."""
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).hint("merge")
    same = F.col("document.doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("document.text") == F.col("gone_hash"))
    return docs.select(F.struct("*").alias("document")).join(gone, same, "left_anti").select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, with_documents=True).where("kept").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that others repeat."""
    kept = dedup_lines(docs).select("document.*")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return _without(docs, near_duplicates(docs).where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of weighted sources takes them; one that
    it takes in part goes in whole if that is at least half."""
    mixed = mix_sources(docs).withColumn("copies", F.col("copies") + (F.col("share") >= 0.5).cast("int"))
    times = F.sequence(F.lit(1), F.col("copies"))
    return mixed.where("copies > 0").select("document", F.explode(times)).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("source_mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return reduce(lambda rows, stage: staged(stage[1](spark, rows, source_dir), stage[0]), STAGES, docs)
