"""The language of documents, told by hyperdimensional profiles.

Every letter has a random vector of signs.  Three letters in a row are bound
into one vector: the first two are rotated by their place and all three are
multiplied, so other letters, or the same in another order, give an unrelated
vector.  A text is the sum of its letter triples, a language the sum of its
texts, and the cosine between them tells how alike their spelling is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
MAX_LANGUAGES = 10_000
# Texts are read in parts of PART_CHARS, and blocks of parts in slices of
# SLICE_TRIPLES, so memory doesn't follow the length of a text or its alphabet.
PART_CHARS = 1 << 18
BLOCK_PARTS = 512
SLICE_TRIPLES = 8192
PRECISION = 1 << 20


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@lru_cache(maxsize=1 << 14)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng([11, letter]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _symbols(text: str) -> np.ndarray:
    """Lower-case letters as code points, with one 0 before, between and
    after words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[0], np.where(_is_letter()[codes], codes, 0), [0]])
    return codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]


def _block_vectors(parts: list[np.ndarray]) -> np.ndarray:
    """The bundled letter triples of each part, one row a part."""
    symbols = np.concatenate(parts)
    present = np.zeros(0x110000, bool)
    present[symbols] = True
    letters = np.flatnonzero(present)
    number = np.zeros(0x110000, np.int64)
    number[letters] = np.arange(len(letters))
    own = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    s, n = number[symbols], len(letters)
    inside = own[2:] == own[:-2]
    keys = ((own[2:] * n + s[:-2]) * n + s[1:-1]) * n + s[2:]
    keys, counts = np.unique(keys[inside], return_counts=True)
    rows, triples = np.divmod(keys, n ** 3)
    distinct, column = np.unique(triples, return_inverse=True)
    signs = np.stack([_letter_vector(int(x)) for x in letters])
    first, second = np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1)
    out = np.zeros((len(parts), DIMENSIONS), np.float32)
    for at in range(0, len(distinct), SLICE_TRIPLES):
        some = distinct[at:at + SLICE_TRIPLES]
        bound = first[some // (n * n)] * second[some // n % n] * signs[some % n]
        here = (column >= at) & (column < at + len(some))
        times = np.zeros((len(parts), len(some)), np.float32)
        times[rows[here], column[here] - at] = counts[here]
        out += times @ bound.astype(np.float32)
    return out


def profiles(texts: list[str | None]) -> np.ndarray:
    """A unit vector for each text; zeros where it has no letter."""
    out = np.zeros((len(texts), DIMENSIONS))
    owners, parts, size = [], [], 0

    def add() -> None:
        if parts:
            np.add.at(out, owners, _block_vectors(parts))

    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), PART_CHARS):
            part = _symbols(text[at:at + PART_CHARS])
            if len(part) < 3:
                continue
            if len(parts) == BLOCK_PARTS or size + len(part) > 4 * PART_CHARS:
                add()
                owners, parts, size = [], [], 0
            owners.append(i)
            parts.append(part)
            size += len(part)
    add()
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """A unit vector for each known language."""

    languages: list[str]
    prototypes: np.ndarray

    def tell(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The nearest language of each text and its cosine (0 if negative)."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        vectors = profiles(texts)
        near = vectors @ self.prototypes.T
        best = near.argmax(axis=1)
        known = vectors.any(axis=1)
        return ([self.languages[i] if k else UNKNOWN for i, k in zip(best, known)],
                np.where(known, np.clip(near.max(axis=1), 0, 1), 0.0))


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """One prototype for each value of ``lang_col``, from all rows that have
    a language and a letter.

    Tasks send one vector a language, in whole numbers, so their sum doesn't
    depend on the order.  More than ``MAX_LANGUAGES`` values are an error: the
    column then holds something else, and the model would not stay small."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            languages = np.array(b.column(1).to_pylist(), object)
            vectors = np.rint(profiles(b.column(0).to_pylist()) * PRECISION).astype(np.int64)
            for language in set(languages):
                own = vectors[languages == language].sum(axis=0)
                if own.any():
                    sums[language] = sums.get(language, 0) + own
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))],
                                         ["language", "sums"])

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    partial = known.select(text_col, F.col(lang_col).cast("string")).mapInArrow(run, "language string, sums array<long>")
    totals = partial.select("language", F.posexplode("sums").alias("at", "part")).groupBy("language", "at").agg(F.sum("part").alias("total"))
    rows = totals.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("at", "total")))["total"].alias("sums")).limit(
        MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    rows.sort(key=lambda r: r.language)
    sums = np.array([r.sums for r in rows], float).reshape(-1, DIMENSIONS)
    return LanguageModel([r.language for r in rows], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12))


def tell_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` per row of ``docs``, from the whole text
    alone: the most similar language and its cosine.

    Texts that are NULL or have no letter get ``UNKNOWN`` and 0, as do all when
    the model knows no language.  Of equally near languages the first in
    alphabetical order wins.  Repeated rows score alike; other columns are
    ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            languages, scores = model.tell(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             [id_col, "lang_pred", "score"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
