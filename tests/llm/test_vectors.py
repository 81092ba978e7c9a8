"""Near-duplicate vectors against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from parcelstar.llm.vector_dedup import MultiIndex, build_index, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    books = [rng.normal(size=(7, 3)), rng.normal(size=(7, 3))]
    units = rng.normal(size=(20, 6))
    d = [((u[:, None] - b[None]) ** 2).sum(axis=2) for u, b in zip((units[:, :3], units[:, 3:]), books)]
    total = (d[0][:, :, None] + d[1][:, None, :]).reshape(20, -1)
    for visits in (1, 5, 49):
        assert (MultiIndex(books, visits).cells(units) == np.argsort(total, axis=1)[:, :visits]).all()


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(250, 16))
    rows = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.05, 0.15, 0.3, 0.3)])
    rows = np.concatenate([rows, rows[:40], rows[:40]]).astype(np.float32)
    labels = [int(i) % 250 % 3 if i % 50 else None for i in range(len(rows))]
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    close = units @ units.T >= 0.93
    close &= np.array([[a is not None and a == b for b in labels] for a in labels])
    np.fill_diagonal(close, False)
    table = spark.createDataFrame([(i, r.tolist(), k, "x") for i, (r, k) in enumerate(zip(rows, labels))], SCHEMA)
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    n = np.array([got[i].n_links for i in range(len(rows))])
    assert (n <= close.sum(axis=1)).all() and n.sum() >= 0.95 * close.sum()
    smallest = np.arange(len(rows))
    for _ in range(50):
        smallest = np.minimum(smallest, np.where(close, smallest[None], len(rows)).min(axis=1))
    assert np.mean([got[i].component_id == smallest[i] for i in range(len(rows))]) > 0.95


def test_a_crowded_cell_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("parcelstar.llm.vector_dedup.BLOCK_ROWS", 32)
    rng = np.random.default_rng(3)
    rows = (np.ones(8) + rng.normal(size=(300, 8)) * 0.001).tolist()
    got = near_duplicate_vectors(spark.createDataFrame([(i + 5, r, 1, "") for i, r in enumerate(rows)], SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(299, 5)}


def test_vectors_that_link_with_nothing(spark):
    one = [1.0, 2.0]
    rows = [(1, one, 1, ""), (2, one, 1, ""), (3, [2.0, 4.0], 1, ""), (4, one, 2, ""), (5, one, None, ""), (6, None, 1, ""),
            (7, [0.0, 0.0], 1, ""), (8, [1.0, None], 1, ""), (9, [float("nan"), 2.0], 1, ""), (10, [1.0, 2.0, 0.0], 1, ""),
            (11, [], 1, ""), (12, [float("inf"), 1.0], 1, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1)} | {i: (0, i) for i in range(4, 13)}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_visits_reach_the_target_recall():
    rng = np.random.default_rng(4)
    sample = rng.normal(size=(3000, 32))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    index = build_index(sample, 50_000)
    assert 1 <= index.visits < len(index.books[0]) ** 2
