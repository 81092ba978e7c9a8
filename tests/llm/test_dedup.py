"""Line and SimHash deduplication against brute force on small made-up rows."""

from __future__ import annotations

import random

import pytest
import xxhash

from parcelstar.llm.graph import components
from parcelstar.llm.line_dedup import _ranged, dedup_lines
from parcelstar.llm.quality_rules import measure
from parcelstar.llm.simhash import close_links, fingerprint, near_duplicates


def _smallest_reachable(nodes, linked):
    own = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and own[b] < own[a]:
                    own[a], changed = own[b], True
    return own


def test_components_of_chains_stars_and_cycles(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    pairs += [(-5, -3), (-3, -5), (7, 7), (300, 300)]
    got = dict(components(spark.createDataFrame(pairs, "x long, y long")).collect())
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200, 202: 200, -5: -5, -3: -5}
    assert got == expected
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def _plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [None, "", " \n", "One", "one two", "É One two three\x0bfour", "a b c " * 500]
    assert [fingerprint(t.encode() if t is not None else None) for t in texts] == [_plain_fingerprint(t) for t in texts]
    # the hash is Spark's own, so prints can be recomputed in SQL
    row = spark.createDataFrame([("one two",)], "t string").selectExpr("xxhash64(t)").first()[0]
    assert row % 2**64 == fingerprint(b"one two")


def test_long_texts_are_read_in_blocks(monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["a", "É", "three", "x" * 30, "\n"]) for _ in range(n)) for n in (1, 2, 3, 50, 400)]
    whole = [(fingerprint(t.encode()), [str(x) for x in measure(t.encode())]) for t in texts]
    monkeypatch.setattr("parcelstar.llm.blocks.BLOCK_BYTES", 7)
    assert [(fingerprint(t.encode()), [str(x) for x in measure(t.encode())]) for t in texts] == whole
    assert [f for f, _ in whole] == [_plain_fingerprint(t) for t in texts]


def test_texts_of_fifty_megabytes():
    words = b"".join(b"%07d" % i + (b" " if i % 9 else b"\n") for i in range(1_000_000)) * 6
    assert measure(words)[:2] == (6_000_000, 42_000_000) and fingerprint(words)
    unbroken = b"x" * (50 << 20)
    assert measure(unbroken)[:5] == (1, 50 << 20, 0, 0, 0)
    assert fingerprint(unbroken) == xxhash.xxh64_intdigest(unbroken, seed=42)


def test_close_fingerprints_link_like_all_pairs(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        seed = rng.getrandbits(64)
        for _ in range(12):
            prints.add(seed)
            for _ in range(rng.choice([1, 1, 2, 3])):
                seed ^= 1 << rng.randrange(64)
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    got = dict(components(close_links(spark.createDataFrame([(p,) for p in signed], "p long"))).collect())
    expected = _smallest_reachable(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert {p: got.get(p, p) for p in signed} == expected


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base, 1), (3, base, 2), (9, base.upper(), 3), (1, None, 4), (4, "", 5), (8, "alone here", 6),
            (8, "alone here", 6), (None, base, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect()))
    assert got == [(0, 3), (1, 1), (3, 3), (4, 1), (5, 3), (8, 8), (8, 8), (9, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0


def _plain_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").encode().lower().decode()
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_lines_match_a_plain_pass(spark):
    rng = random.Random(3)
    pool = [f"A shared line number {i} É" for i in range(6)] + ["short", "", "  A SHARED line number 0 É\t", "x" * 20,
                                                               "a shared line number 0 é"]
    rows = [(i, "\n".join(rng.choice(pool + [f"an own line of document {i}"]) for _ in range(rng.randrange(12)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n"), (53, "\n".join(pool * 60))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, dropped string")
    got = {r.document.doc_id: (r.document.text, r.n_lines, r.n_dropped) for r in dedup_lines(docs).collect()}
    assert got == _plain_lines(rows)


def test_frequent_lines_are_split_over_ranges(spark, monkeypatch):
    monkeypatch.setattr("parcelstar.llm.line_dedup.ROWS_PER_SPLIT", 10)
    rows = [(i, "\n".join(["a line in every document", f"a line in every {i % 9}th document"] * (i % 3 + 1)
                          + ["a line in two documents only"] * 20 * (i < 2))) for i in range(90)]
    docs = spark.createDataFrame(rows + [(None, rows[0][1])], "doc_id long, text string")
    got = {r.document.doc_id: (r.document.text, r.n_lines, r.n_dropped) for r in dedup_lines(docs).collect()}
    got.pop(None)
    assert got == _plain_lines(rows)


def test_lines_move_by_range_alone(spark):
    lines = spark.range(1000).selectExpr("id", "id AS text_hash", "0 AS line", "id % 7 AS h1", "id % 7 AS h2")
    plan = _ranged(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning" not in plan


def test_lines_of_odd_tables(spark):
    line = "the same line in every row"
    rows = [(None, line), (1, line), (1, line), (2, line), (3, line + "\n" + line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.document.doc_id or 0, r.document.text) for r in dedup_lines(docs).collect())
    assert got == [(0, ""), (1, ""), (1, ""), (2, ""), (3, line + "\n" + line)]
    assert dedup_lines(docs.limit(0)).count() == 0
