"""Near-duplicate vectors found through an inverted multi-index.

Each half of a vector has its own codebook; a pair of codewords names a cell
of their product grid, and every vector is listed in its nearest cell.  A
vector then visits cells from the nearest outwards, as many as it takes to
meet partners at the similarity threshold with the target recall, and is
compared with the vectors listed there in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.graph import components
from parcelstar.llm.staging import staged

MIN_COSINE = 0.93
TARGET_RECALL = 0.97
SAMPLE_ROWS = 20_000
ROWS_PER_CELL = 1024
MAX_CODEWORDS = 1024
BLOCK_ROWS = 8192
COMPARED_ROWS = 512


class MultiIndex:
    """Two codebooks and the number of cells a search visits."""

    def __init__(self, books: list[np.ndarray], visits: int = 1):
        self.books, self.visits = books, visits

    def cells(self, units: np.ndarray) -> np.ndarray:
        """The ``visits`` nearest cells of each vector, nearest first.

        Cells rank by the sum of the distances to both codewords.  The cell
        of the a-th and b-th nearest codewords comes after all those nearer
        in both, so only cells with ``(a + 1)(b + 1) <= visits`` compete:
        the ones a traversal from the nearest cell outwards would reach."""
        halves = np.split(units, [units.shape[1] // 2], axis=1)
        near = []
        for half, book in zip(halves, self.books):
            d = (book ** 2).sum(axis=1) - 2 * half @ book.T
            order = np.argsort(d, axis=1, kind="stable")[:, :self.visits]
            near.append((order, np.take_along_axis(d, order, axis=1)))
        (first, d1), (second, d2) = near
        a, b = np.divmod(np.arange(first.shape[1] * second.shape[1]), second.shape[1])
        fair = (a + 1) * (b + 1) <= self.visits
        a, b = a[fair], b[fair]
        best = np.argsort(d1[:, a] + d2[:, b], axis=1, kind="stable")[:, :self.visits]
        return np.take_along_axis(first[:, a] * len(self.books[1]) + second[:, b], best, axis=1)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    book = points[rng.choice(len(points), size, replace=False)]
    for _ in range(8):
        own = ((book ** 2).sum(axis=1) - 2 * points @ book.T).argmin(axis=1)
        counts = np.bincount(own, minlength=size)
        sums = np.stack([np.bincount(own, column, size) for column in points.T], axis=1)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def build_index(sample: np.ndarray, total: int, min_cosine: float = MIN_COSINE, recall: float = TARGET_RECALL,
                seed: int = 3) -> MultiIndex:
    """Codebooks fitted to unit vectors of a sample, for ``total`` vectors.

    The number of visits is measured: sample vectors are turned away by the
    threshold angle in random directions, and for ``recall`` of these pairs
    one of the two must visit the other's cell."""
    rng = np.random.default_rng(seed)
    size = int(np.clip(np.ceil((total / ROWS_PER_CELL) ** 0.5), 1, min(MAX_CODEWORDS, len(sample))))
    books = [_codebook(half, size, rng) for half in np.split(sample, [sample.shape[1] // 2], axis=1)]
    some = sample[rng.permutation(len(sample))[:1000]]
    away = rng.normal(size=some.shape)
    away -= (away * some).sum(axis=1, keepdims=True) * some
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    away = min_cosine * some + (1 - min_cosine ** 2) ** 0.5 * away
    ends = [(some, MultiIndex(books).cells(away)), (away, MultiIndex(books).cells(some))]
    visits, found, at = 1, 0.0, np.zeros(1, np.int64)
    while found < recall and visits < size * size:
        visits = min(2 * visits, size * size)
        met = [MultiIndex(books, visits).cells(units) == home for units, home in ends]
        at = np.argmax(np.column_stack([met[0] | met[1], np.ones(len(some), bool)]), axis=1)
        found = float((at < visits).mean())
    return MultiIndex(books, int(np.quantile(at, min(recall, found), method="higher")) + 1)


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """Unit vectors, in double precision, from their bytes."""
    raw = np.frombuffer(b"".join(column.to_pylist()), dtype).astype(np.float64).reshape(len(column), -1)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _comparable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, dtype: str) -> DataFrame:
    """``(id, label, vector, h1, h2)`` with the vector's bytes, NULL if it can't
    link, and two hashes that stand for them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = []
            for v in b.column(2):
                v = None if v.as_py() is None or v.values.null_count else v.values.to_numpy(zero_copy_only=False).astype(dtype)
                packed.append(v.tobytes() if v is not None and np.isfinite(v).all() and v.any() else None)
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(packed, pa.binary())], ["id", "label", "vector"])

    vector = F.when(F.col(label_col).isNotNull(), F.col(vector_col))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          vector.alias("vector"))
    return rows.mapInArrow(run, "id long, label string, vector binary").withColumns({
        "h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})


def _visits(classes: DataFrame, index: MultiIndex, dtype: str) -> DataFrame:
    """A row for each cell that a class visits, its own first (``visit`` 0);
    all carry the whole list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                cells = index.cells(_matrix(b.column("vector"), dtype))
                yield b.append_column("cells", pa.array(cells.tolist(), pa.list_(pa.int32())))

    found = classes.select("id", "label", "vector", "copies").mapInArrow(
        run, "id long, label string, vector binary, copies long, cells array<int>")
    return found.select("*", F.posexplode("cells").alias("visit", "cell"))


def _links(placed: DataFrame, min_cosine: float, dtype: str) -> DataFrame:
    """Compare the listed vectors of each block with each other and with
    the block's visitors.

    Gives ``(a, b, n)``: links enough to connect what is linked (``n``
    NULL), and numbers of linked vectors to add up for ``a`` (``b`` NULL)."""
    def compared(listed: pa.RecordBatch, units: np.ndarray, visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        close = _matrix(visitors.column("vector"), dtype) @ units.T >= min_cosine
        ids, own = (b.column("id").to_numpy() for b in (visitors, listed))
        close &= ids[:, None] != own[None]
        v, m = np.nonzero(close)
        if not len(v):
            return
        first = close.argmax(axis=1)
        leads = np.unique(first[v])
        joined = [(own[lead], own[close[(first == lead) & close[:, lead]].any(axis=0)]) for lead in leads]
        reached = np.unique(v)
        a = np.concatenate([ids[reached], *(np.full(len(others), lead) for lead, others in joined)])
        b = np.concatenate([own[first[reached]], *(others for _, others in joined)])
        home = visitors.column("cells").flatten().to_numpy().reshape(len(ids), -1)[:, 0]
        visited = listed.column("cells").flatten().to_numpy().reshape(len(own), -1)
        both_ways = (visited[m] == home[v][:, None]).any(axis=1)  # then the pair is met twice and counts once
        counted = ~both_ways | (ids[v] < own[m])
        v, m = v[counted], m[counted]
        n_visitor = np.bincount(v, listed.column("copies").to_numpy()[m], len(ids)).astype(np.int64)
        n_listed = np.bincount(m, visitors.column("copies").to_numpy()[v], len(own)).astype(np.int64)
        total = np.concatenate([n_visitor, n_listed])
        some = total > 0
        none = lambda n: pa.nulls(n, pa.int64())
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([a, np.concatenate([ids, own])[some]])),
            pa.concat_arrays([pa.array(b), none(int(some.sum()))]),
            pa.concat_arrays([none(len(b)), pa.array(total[some])])], ["a", "b", "n"])

    def against(listed: list[pa.RecordBatch], visitors: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _matrix(listed[0].column("vector"), dtype)
        for part in visitors:
            for at in range(0, part.num_rows, COMPARED_ROWS):
                yield from compared(listed[0], units, part.slice(at, COMPARED_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, listed, whole = None, [], False  # whole: all listed vectors of the block have come
        for b in batches:
            keys = list(zip(*(b.column(c).to_pylist() for c in ("label", "bytes", "cell", "block", "listed"))))
            edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for start, end in zip(edges, edges[1:]) if keys else ():
                part, new = b.slice(start, end - start), keys[start][:4] != block
                if listed and not whole and (new or not keys[start][4]):
                    listed, whole = [pa.concat_batches(listed)], True
                    yield from against(listed, listed)
                if new:
                    block, listed, whole = keys[start][:4], [], False
                if keys[start][4]:
                    listed.append(part)
                elif listed:
                    yield from against(listed, [part])
        if listed and not whole:
            listed = [pa.concat_batches(listed)]
            yield from against(listed, listed)

    keys = ["label", "bytes", "cell", "block"]
    return placed.repartition(*keys).sortWithinPartitions(*keys, F.desc("listed")).mapInArrow(run, "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors of one label with at least ``min_cosine``.

    Returns ``id_col``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (smallest id reachable, itself included) per row.  No
    link is below the threshold; the index may miss a few at it.  Equal
    vectors are searched once.  Vectors that are NULL, zero or hold NULL or
    non-finite components, and those without a label, link with nothing;
    vectors of different lengths don't link.  Ids are numbers; rows that
    repeat one count as further vectors.  A cell with many vectors is dealt
    out in blocks, so no task holds it whole."""
    dtype = "<f4" if vectors.schema[vector_col].dataType.elementType.simpleString() == "float" else "<f8"
    rows = staged(_comparable(vectors, id_col, vector_col, label_col, dtype), "vectors")
    classes = staged(rows.where("vector IS NOT NULL").groupBy("label", "h1", "h2").agg(
        F.first("vector").alias("vector"), F.min("id").alias("class_id"), F.count("*").alias("copies")), "vector-classes")
    named = classes.withColumn("bytes", F.octet_length("vector"))
    found = None
    for r in named.groupBy("bytes").count().orderBy("bytes").collect():  # one row a vector length
        same = named.where(F.col("bytes") == r.bytes)
        sample = same.sample(min(1.0, SAMPLE_ROWS / r["count"]), seed=1).select("vector").limit(SAMPLE_ROWS).toArrow()
        if not sample.num_rows:
            sample = same.select("vector").limit(SAMPLE_ROWS).toArrow()
        index = build_index(_matrix(sample["vector"].combine_chunks(), dtype), r["count"], min_cosine)
        visits = _visits(same.withColumnRenamed("class_id", "id"), index, dtype).withColumn("bytes", F.lit(r.bytes))
        found = visits if found is None else found.unionByName(visits)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    # Written first, so that Spark knows its size: a small list goes to the vectors, which then move only once.
    cells = staged(found.where("visit = 0").groupBy("label", "bytes", "cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")), "vector-cells")
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = found.join(cells, ["label", "bytes", "cell"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "listed", (F.col("visit") == 0) & (F.col("block") == own_block))
    links = staged(_links(placed.select("label", "bytes", "cell", "block", "listed", "id", "vector", "copies", "cells"),
                          min_cosine, dtype), "vector-links")
    grouped = components(links.where("b IS NOT NULL").select("a", "b"))
    counts = links.where("b IS NULL").groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("others"))
    known = classes.join(counts, "class_id", "left").join(grouped, F.col("class_id") == F.col("node"), "left").select(
        "label", "h1", "h2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"))
    linked = F.when(F.col("vector").isNotNull(), F.col("h1")).alias("h1")
    return rows.select("id", "label", linked, "h2").join(known, ["label", "h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
