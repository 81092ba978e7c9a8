"""Misspellings against all pairs of words, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from parcelstar.llm import spelling_variants
from parcelstar.llm.spelling_variants import group_spellings

SCHEMA = "doc_id long, text string, word string, n int"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts: list[str | None], min_chars: int = 6) -> dict[str, tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in counts.items() if len(w) >= min_chars and c >= 5}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def invented_texts() -> list[str | None]:
    rng = random.Random(8)
    words = ["".join(rng.choices("abÉé÷", k=rng.choice((5, 6, 7, 8)))) for _ in range(150)]
    words += ["aaaaaaa", "aaaaaa", "AAAAAAAA", "commonword", "comonword", "comonwrd"]
    texts = [", ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=200)) for _ in range(40)]
    texts += ["commonword " * 500, "comonword " * 90, "comonwrd " * 6, None, "", "1 2 3", "x" * 5000 + " " + "x" * 4999 + "y"]
    return texts + texts[-1:] * 4


@pytest.mark.parametrize("window", [spelling_variants.WINDOW_BLOCKS, 7])
def test_groups_match_all_pairs(spark, monkeypatch, window):
    monkeypatch.setattr(spelling_variants, "WINDOW_BLOCKS", window)
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(docs).collect()}
    want = plain_groups(texts)
    assert got == want
    assert want["comonwrd"][:2] == ("comonword", "commonword")


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None, "x", 1), (None, "", "x", 1), (2, "few words", "x", 1)], SCHEMA)
    assert group_spellings(docs).isEmpty()
    assert group_spellings(docs.limit(0)).columns == ["word", "form", "root", "n", "n_near", "form_n"]
