"""Languages told by spelling, on made-up words."""

from __future__ import annotations

import random

import numpy as np

from parcelstar.llm.language_id import PART_CHARS, UNKNOWN, learn_languages, profiles, tell_languages

SCHEMA = "doc_id long, text string, lang string, lang_pred int, score string"
SYLLABLES = {"aa": ["tha", "ing", "ne", "wor"], "bb": ["ßen", "tha", "ück", "sch"], "cc": ["жи", "ка", "то", "нет"]}


def invented(language: str, words: int, seed: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_profiles_count_letter_triples():
    one, same, turned, other, none = profiles(["abc abc", "ABC, 12 abc!", "cba cba", "xyz", "12 - ?"])
    assert np.allclose(one, same)
    assert abs(one @ turned) < 0.2 and abs(one @ other) < 0.2
    assert not none.any()


def test_long_texts_are_read_whole_in_parts():
    text = "abcd " * (PART_CHARS // 4) + "xyz " * PART_CHARS
    assert profiles([text, "xyz", None])[0] @ profiles(["xyz"])[0] > 0.8


def test_held_out_texts_are_told_right(spark):
    rows = [(i, invented(k, 5 + i % 40, i), k, 1, "x") for i in range(120) for k in SYLLABLES]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    model = learn_languages(docs.where("doc_id < 60"))
    assert model.languages == sorted(SYLLABLES)
    held_out = docs.where("doc_id >= 60").select(docs.lang.alias("doc_id"), "text")  # the language as id, to compare
    told = tell_languages(held_out, model).collect()
    assert len(told) == 180 and sum(r.doc_id == r.lang_pred for r in told) >= 178
    assert all(0 <= r.score <= 1 for r in told)


def test_odd_texts_and_no_model(spark):
    docs = spark.createDataFrame([(1, None, "aa", 1, "x"), (1, "", "aa", 1, "x"), (None, "42 ...", None, 1, "x"),
                                  (2, "thaing", "aa", 1, "x"), (2, "thaing", "aa", 1, "x")], SCHEMA)
    got = tell_languages(docs, learn_languages(docs)).collect()
    assert [(r.lang_pred, round(r.score, 6)) for r in got] == [(UNKNOWN, 0.0)] * 3 + [("aa", 1.0)] * 2
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in tell_languages(docs, nothing).collect()} == {UNKNOWN}
    assert tell_languages(docs.limit(0), nothing).isEmpty()
