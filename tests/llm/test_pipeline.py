"""The stages one after the other, on made-up documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice("the of and to river stone walked under a bright morning sky house".split()) + "xyz"[:rng.randrange(3)]
                               + str(rng.randrange(50)) * (rng.random() < 0.2) for _ in range(n))
    notice = "This line stands in many of the documents."
    texts = [prose(150) + (f"\n{notice}" if i % 2 else "") for i in range(40)]
    texts += [texts[0], texts[2] + " end", "too short", None, "", "word " * 300]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "kept as it is") for i, t in enumerate(texts)]
    rows += [rows[4], (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch)
        if name != "packing":
            assert out.columns == docs.columns
        path = f"{scratch}/{name}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs.collect()
    ids = {name: Counter(r.doc_id for r in rows) for name, rows in seen.items()}
    assert set(ids["quality_rules"]) == set(range(42)) and ids["quality_rules"][4] == 2
    assert [r.doc_id for r in seen["line_dedup"] if notice in r.text] == [39]
    assert all(r.n_chars == len(r.text) for r in seen["line_dedup"])
    assert 40 not in ids["near_duplicates"] and 0 in ids["near_duplicates"]
    assert set(ids["source_mix"]) <= set(ids["near_duplicates"]) and max(ids["source_mix"].values()) <= 4
    assert set(ids["packing"]) == set(ids["source_mix"])


def test_an_empty_table_passes_through(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
