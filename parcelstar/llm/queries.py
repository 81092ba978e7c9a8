"""The operators of this package applied to a source folder.

Each function takes ``(spark, source_dir)``, reads whole tables of that
folder and returns the operator's full result, with digests in place of
texts where a text would only repeat the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm import (centroid_clusters, language_id, line_dedup, mixing, packing, personal_data, quality_model,
                            quality_rules, secret_scan, sharding, simhash, vector_dedup)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _joined(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digest(findings: DataFrame, base_kinds: tuple[str, ...]) -> list[Column]:
    """Counts and a SHA-256 of the kinds reported without further evidence,
    and all spans as text."""
    found = F.col("findings")
    base = F.filter(found, lambda s: s["rank"] < len(base_kinds))
    count = lambda rank: F.size(F.filter(found, lambda s: s["rank"] == rank)).cast("long")
    return [*(count(i).alias(f"n_{kind}") for i, kind in enumerate(base_kinds)),
            F.sha2(_joined(base), 256).alias("base_sha256"), _joined(found).alias("spans")]


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds secrets, multipart credentials included."""
    found = secret_scan.scan_secrets(_table(spark, source_dir, "documents"))
    return found.select("doc_id", *_digest(found, secret_scan.BASE_KINDS))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    return found.select("doc_id", *_digest(found, personal_data.BASE_KINDS))


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of each document, eight shards of near equal bytes."""
    placed = sharding.assign_shards(_table(spark, source_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a mix of weighted sources."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents"))
    size = mixing.word_count(F.col("document.text"))
    taken = size * F.col("copies") + F.round(size * F.col("share")).cast("long")
    return mixed.select("document.doc_id", size.alias("size"), "source_size", "target", taken.alias("taken"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without lines that others repeat."""
    kept = line_dedup.dedup_lines(_table(spark, source_dir, "documents"))
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.sha2("document.text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near copies."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return packing.pack_documents(_table(spark, source_dir, "documents"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many near copies each vector has, and which of a group to keep."""
    found = vector_dedup.near_duplicate_vectors(_table(spark, source_dir, "embeddings"))
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The learned quality of each document.  A fifth of the ids, by their
    checksum, never teach the model, so its accuracy can be measured there."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length, repetition and divergence measures of each document, and
    whether it stays."""
    return quality_rules.judge_quality(_table(spark, source_dir, "documents"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of each vector, its distance, and a digest of the centroid."""
    placed = centroid_clusters.cluster_vectors(_table(spark, source_dir, "embeddings"))
    return placed.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document by its spelling.  A quarter of the ids, by
    their checksum, never teach the model, so its accuracy can be measured there."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    told = language_id.tell_languages(docs, language_id.learn_languages(docs.where(~held_out)))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
