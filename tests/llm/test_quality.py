"""Quality rules against a plain count, and the classifier's accuracy on
held-out made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from parcelstar.llm.quality_model import QualityModel, features, fit_quality, score_quality, train
from parcelstar.llm.quality_rules import MAX_CHAR_DISTANCE, judge_quality

WHITE = " \t\n\x0b\x0c\r"


def _plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, duplicate = set(), 0
    for line in text.split("\n"):
        if line.strip(WHITE):
            duplicate += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicate, len(repeated))


def test_counts_match_a_plain_pass(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "a b c a b c", "é😀 | <x> y\n#\n#\n \n \n# ", "one\r\none\r\ntwo", "a a a a"]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "é", "&"]) for _ in range(300)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge_quality(docs).collect()}
    assert got == {i: _plain_counts(t) for i, t in enumerate(texts)}
    for r in judge_quality(docs).collect():
        failed = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert r.base_failed == failed and (not failed or not r.kept)
    assert judge_quality(docs.limit(0)).count() == 0


def _prose(rng, n=200):
    return " ".join(rng.choice("the of and to river stone walked under a bright morning sky, house. tree".split())
                    + rng.choice(["", "", "s", "ing"]) for _ in range(n))


def test_divergent_texts_go_and_prose_stays(spark):
    rng = random.Random(2)
    prose = [_prose(rng) for _ in range(60)]
    junk = [_prose(rng).upper().replace(" ", "!! "), _prose(rng).replace(" ", " | "), _prose(rng).replace(" ", "&&& ")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + junk)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert all(rows[i].kept for i in range(60))
    assert all(not rows[i].kept and rows[i].char_distance > MAX_CHAR_DISTANCE for i in range(60, 63))


def test_texts_without_common_words_go(spark):
    rng = random.Random(5)
    salad = [" ".join(rng.choice("river stone walked under bright morning sky house tree".split()) + rng.choice("abcdefgh") for _ in range(n))
             for n in (60, 300, 3000)]
    rows = [(i, _prose(rng), "en" if i % 2 else None) for i in range(80)]
    rows += [(100 + i, t, lang) for i, t in enumerate(salad) for lang in ("en", None)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(r.kept == (r.doc_id < 100) for r in got)


def test_texts_marked_with_another_language_go(spark):
    rng = random.Random(6)
    common = {"es": "de la el los que en se del las con", "fr": "de la le les que en et des du une"}
    other = lambda: rng.choice(["piedra", "maison", "sol", "table"]) + rng.choice("abcdefgh") + rng.choice("abcdefgh")
    text = lambda lang: " ".join(rng.choice(common[lang].split()) if rng.random() < 0.22 else other() for _ in range(300))
    rows = [(i, text(lang), lang) for i in range(40) for lang in common] + [(100, text("es"), "fr"), (101, text("fr"), "es")]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(r.kept == (r.doc_id < 100) for r in got)


def test_classifier_is_accurate_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, _prose(rng, 80) if i % 3 else _prose(rng, 80).replace(" ", rng.choice([" | ", "%% "])), int(i % 3 > 0), 0.5)
            for i in range(500)]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows] + [(900, None, 0.1), (901, "", 0.1)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in rows if i < 400] + [(3, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q, _ in rows[400:]]) > 0.95
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    assert score_quality(docs.limit(0), model).count() == 0
    again = fit_quality(docs.repartition(5), labels)
    assert again.bias == pytest.approx(model.bias)


def test_a_model_without_rows_answers_one_half():
    assert train([]).score(b"anything") == pytest.approx(0.5)


def test_long_texts_are_scored_in_parts():
    text = b"some words that go on " * 120_000
    model = QualityModel(np.random.default_rng(1).normal(size=1 << 15), 0.0)
    whole = model.weights[features(text)].mean()
    assert model.score(text) == pytest.approx(1 / (1 + np.exp(-whole)), abs=1e-4)
