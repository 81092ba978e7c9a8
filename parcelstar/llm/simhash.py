"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where most of its shingle hashes
have it set, so similar texts get fingerprints that differ in few bits.
Fingerprints are cut into eight blocks: two that differ in at most
``max_bits`` bits agree in the blocks left untouched, so every close pair
meets in a bucket keyed by those blocks, where the distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.blocks import blocks
from parcelstar.llm.graph import components
from parcelstar.llm.staging import staged

BLOCKS = 8
SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text over its ``words``-word shingles, repeats
    included, A-Z lower-cased; 0 for a text without words.  Long texts are read
    in blocks."""
    ones, total, open_words = np.zeros(64, np.int64), 0, []
    for block in blocks((text or b"").lower()):  # bytes: only ASCII letters and ASCII white space count
        parts = open_words + block.split()
        if len(parts) >= words:
            n_ones, n = _bit_counts(map(b" ".join, zip(*(parts[i:] for i in range(words)))))
            ones, total = ones + n_ones, total + n
        open_words = parts[max(0, len(parts) - words + 1):]
    if not total and open_words:
        ones, total = _bit_counts([b" ".join(open_words)])
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def _bit_counts(shingles: Iterable[bytes]) -> tuple[np.ndarray, int]:
    """How many of the hashes have each bit set, and how many hashes there are."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64), len(hashes)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, text_hash, fingerprint)`` per row, the fingerprint as a
    signed long, the hash to tell rows apart that share an id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in b.column(2)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(prints.view(np.int64))],
                                             [id_col, "text_hash", "fingerprint"])

    texts = docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, text_hash long, fingerprint long"
    return texts.mapInArrow(run, schema)


def _masks(max_bits: int) -> np.ndarray:
    """The bits of every set of blocks that ``max_bits`` flips can leave alone."""
    width = 64 // BLOCKS
    single = [((1 << width) - 1) << (width * i) for i in range(BLOCKS)]
    return np.array([sum(c) for c in combinations(single, BLOCKS - max_bits)], np.uint64).view(np.int64)


def _grow(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Clusters of one bucket: a first fingerprint and those reachable from it."""
    rest = prints.view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
    while rest.size > 1:
        first, rest, reached = rest[0], rest[1:], [rest[:1]]
        edge = [first]
        while edge and rest.size:
            near = np.bitwise_count(rest ^ edge.pop()) <= max_bits
            if near.any():
                reached.append(rest[near])
                edge.extend(rest[near])
                rest = rest[~near]
        if len(reached) > 1:
            yield first, np.concatenate(reached[1:])


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (one column)
    within ``max_bits`` bits of each other.

    A bucket gives links from its clusters' first members, not all pairs.
    Its members differ in the free blocks alone, so with two bits it holds at
    most 65,536 fingerprints, however many documents there are."""
    masks = _masks(max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2, 0), np.int64)  # the last bucket may go on in the next batch
        for b in batches:
            rows = np.concatenate([kept, np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns])], axis=1)
            ends = _ends(rows, masks)
            cut = ends[-2] if len(ends) > 1 else 0
            yield from _linked(rows[:, :cut], ends[:-1], max_bits)
            kept = rows[:, cut:]
        yield from _linked(kept, _ends(kept, masks), max_bits)

    name = prints.columns[0]
    keyed = prints.select(F.explode(F.array(*(
        F.struct(F.lit(i).cast("long").alias("blocks"), F.col(name).alias("print")) for i in range(len(masks)))))
        .alias("r")).select("r.*")
    shared = F.col("print").bitwiseAND(F.element_at(F.lit(masks.tolist()), F.col("blocks").cast("int") + 1))
    return (keyed.withColumn("shared", shared).repartition("blocks", "shared")
            .sortWithinPartitions("blocks", "shared", "print").select("blocks", "print")
            .mapInArrow(run, "a long, b long"))


def _ends(rows: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Where each bucket of sorted rows ends."""
    if not rows.shape[1]:
        return np.empty(0, np.int64)
    blocks, shared = rows[0], rows[1] & masks[rows[0]]
    new = (blocks[1:] != blocks[:-1]) | (shared[1:] != shared[:-1])
    return np.append(np.flatnonzero(new) + 1, rows.shape[1])


def _linked(rows: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    found = [(np.full(len(near), first).view(np.int64), near.view(np.int64))
             for s in np.flatnonzero(ends - starts > 1) for first, near in _grow(rows[1, starts[s]:ends[s]], max_bits)]
    if found:
        a, b = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id_col, text_hash, fingerprint, component_id)`` per row of ``docs``, where
    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.

    Texts with the same fingerprint are one node of the search, so copies
    cost nothing there.  NULL and empty texts have fingerprint 0 and are
    linked like any other.  Rows that repeat an id are kept; a NULL id is
    never a component's smallest unless the component has no other.  Other
    columns are ignored."""
    prints = staged(fingerprints(docs, id_col, text_col, words), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprint-classes")
    grouped = components(close_links(classes.select("fingerprint"), max_bits))
    members = classes.join(grouped, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(members.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "text_hash", "fingerprint", "component_id")
