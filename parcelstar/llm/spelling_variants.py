"""Words that differ from a far commoner word by one letter.

The vocabulary is searched the way a spelling checker does it: all edits of a
word are generated and looked up.  Nearly all of them are no words, so they
first meet a Bloom filter of the vocabulary, which every task holds.  The
filter is a row of 64-bit blocks with a stretch for each word length; an edit
needs one block of the stretch of its length.  Only hits are shuffled, as
pairs of hashes, and joined with the vocabulary, which removes the false ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.staging import staged

MIN_CHARS = 6
MIN_COUNT = 5
COMMONER = 5
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)  # Latin-1 codes
WORDS_PER_BLOCK = 4
# Blocks that a task holds at once (64 MB).  A larger filter is searched in
# several passes, each with another window of it.
WINDOW_BLOCKS = 1 << 23
LONGEST_STRETCH = 64  # this length and all beyond share a stretch
COUNTED_WORDS = 500_000
EDITS_AT_ONCE = 1 << 21

_RANDOM = np.random.default_rng(5)
_VALUES = _RANDOM.integers(1, 1 << 64, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _STEP, np.uint64))


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts.  A word is a
    longest run of letters of the Latin-1 set, A-Z lower-cased."""
    word = re.compile(rf"[a-zÀ-ÿ]{{{min_chars},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for b in batches:
            for text in b.column(0):
                text = text.as_py().lower().decode(errors="replace")  # bytes: lower-cases A-Z alone
                counts.update(word.findall(text) if len(text) < 1 << 20 else (m[0] for m in word.finditer(text)))
                if len(counts) > COUNTED_WORDS:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Stretches:
    """Where the blocks of each word length lie in the whole filter."""

    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def for_words(cls, words_by_length: dict[int, int]) -> Stretches:
        words = np.bincount(list(words_by_length), list(words_by_length.values()), LONGEST_STRETCH + 1).astype(np.int64)
        sizes = -(-words // WORDS_PER_BLOCK)
        return cls(np.cumsum(sizes) - sizes, sizes)

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and the four bits it sets there; block -1
        if no word has this length."""
        length = min(length, LONGEST_STRETCH)
        if not self.sizes[length]:
            return np.full(hashes.shape, -1), np.zeros(hashes.shape, np.uint64)
        mixed = (hashes ^ (hashes >> np.uint64(29))) * _STEP
        block = ((mixed >> np.uint64(32)) * np.uint64(self.sizes[length]) >> np.uint64(32)).astype(np.int64) + self.starts[length]
        mixed = hashes * _STEP
        bits = np.zeros_like(mixed)
        for shift in (40, 46, 52, 58):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return block, bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the words of each length stand, and their letters, a row each."""
    values = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in values], np.int64)
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        step = max(1, EDITS_AT_ONCE // int(n * len(LETTERS)))
        for i in range(0, len(at), step):
            some = at[i:i + step]
            yield some, np.frombuffer("".join(values[some]).encode("latin-1"), np.uint8).reshape(len(some), n)


def _hash(letters: np.ndarray) -> np.ndarray:
    return (_VALUES[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, rows, hashes)`` of one-letter edits of words of one length.

    Two near words find each other from one side: the longer one by leaving
    a letter out, and of two equally long ones that with the smaller letter by
    replacing it.  Leaving out either of two equal neighbours gives the same
    word, so only the first is."""
    count, n = letters.shape
    powers = _powers(n)
    terms = _VALUES[letters] * powers
    before = np.cumsum(terms, axis=1) - terms
    moved = np.concatenate([_VALUES[letters[:, 1:]] * powers[:-1], np.zeros((count, 1), np.uint64)], axis=1)
    after = np.cumsum(moved[:, ::-1], axis=1)[:, ::-1]
    first = np.concatenate([np.ones((count, 1), bool), letters[:, 1:] != letters[:, :-1]], axis=1)
    yield n - 1, np.nonzero(first)[0], (before + after)[first]
    whole = terms.sum(axis=1)
    step = max(1, EDITS_AT_ONCE // (count * len(LETTERS)))
    for at in range(0, n, step):
        some = slice(at, at + step)
        other = (whole[:, None] - terms[:, some])[..., None] + powers[some, None] * _VALUES[LETTERS]
        larger = LETTERS > letters[:, some, None]
        yield n, np.nonzero(larger)[0], other[larger]


def _near_pairs(words: DataFrame, stretches: Stretches) -> DataFrame:
    """``(word, n, near, near_n)``: words one letter apart, each pair once."""
    context = words.sparkSession.sparkContext
    found = None
    for start in range(0, int(stretches.sizes.sum()), WINDOW_BLOCKS):
        blocks = words.where(F.col("block").between(start, start + WINDOW_BLOCKS - 1)).groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        window = np.zeros(min(WINDOW_BLOCKS, int(stretches.sizes.sum()) - start), np.uint64)
        window[blocks["block"].to_numpy() - start] = blocks["bits"].to_numpy().view(np.uint64)
        held = context.broadcast(window)

        def run(batches: Iterator[pa.RecordBatch], held=held, start=start) -> Iterator[pa.RecordBatch]:
            window = held.value
            for b in batches:
                own = b.column("hash").to_numpy()
                for at, letters in _by_length(b.column("word")):
                    for length, rows, hashes in _edits(letters):
                        block, bits = stretches.place(hashes, length)
                        block = block - start
                        inside = np.flatnonzero((block >= 0) & (block < len(window)))
                        hits = inside[window[block[inside]] & bits[inside] == bits[inside]]
                        if len(hits):
                            yield pa.RecordBatch.from_arrays([pa.array(own[at[rows[hits]]]), pa.array(hashes[hits].view(np.int64))],
                                                             ["hash", "edit"])

        hits = staged(words.select("word", "hash").mapInArrow(run, "hash long, edit long"), "spelling-hits")
        held.unpersist()
        found = hits if found is None else found.union(hits)
    near = words.select(F.col("hash").alias("edit"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.join(near, "edit").join(words.select("hash", "word", "n"), "hash").where(
        F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of each word end.  Every step leads to
    a commoner word, and every pass doubles the steps taken."""
    reached = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = staged(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")


def group_spellings(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                    commoner: int = COMMONER) -> DataFrame:
    """The common form of every word that looks like a misspelling.

    One row for each word of at least ``min_chars`` letters that occurs
    ``min_count`` times in all texts.  Two words are near if one inserted,
    deleted or replaced letter turns one into the other.  ``form`` is the near
    word that occurs most often (of equals the first by code points), if that
    is at least ``commoner`` times as often, else NULL.  Returns ``word``,
    ``form``, ``root`` (the last word that forms lead to; the word itself without
    one), ``n``, ``n_near`` and ``form_n``.  NULL and empty texts have no words;
    repeated rows count each time; other columns are ignored."""
    counted = staged(word_counts(docs, text_col, min_chars).where(F.col("n") >= min_count), "vocabulary")
    by_length = counted.groupBy(F.least(F.length("word"), F.lit(LONGEST_STRETCH)).alias("length")).count().collect()
    stretches = Stretches.for_words({r.length: r["count"] for r in by_length})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hashes, block, bits = np.zeros(b.num_rows, np.uint64), np.zeros(b.num_rows, np.int64), np.zeros(b.num_rows, np.uint64)
            for at, letters in _by_length(b.column("word")):
                hashes[at] = _hash(letters)
                block[at], bits[at] = stretches.place(hashes[at], letters.shape[1])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(hashes.view(np.int64)), pa.array(block), pa.array(bits.view(np.int64))],
                                             ["word", "n", "hash", "block", "bits"])

    if not by_length:
        none = F.lit(None)
        return counted.select("word", none.cast("string").alias("form"), F.col("word").alias("root"), "n", F.lit(0).cast("long").alias("n_near"),
                              none.cast("long").alias("form_n"))
    words = staged(counted.mapInArrow(run, "word string, n long, hash long, block long, bits long"), "hashed-vocabulary")
    pairs = staged(_near_pairs(words, stretches), "near-words")
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= commoner * F.col("n")
    near = staged(best.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                              F.when(is_form, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = _roots(near.where("form IS NOT NULL"))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
