"""Quality rules for documents: length, repetition and divergence from the
document's language.

A text's mix of character classes and of very common words is compared with
the average of all documents of its language by Jensen-Shannon distance.
Tables, shouting and symbol noise stand far off in the first, word salad and
wrong languages in the second.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.llm.blocks import LINE_END, blocks
from parcelstar.llm.staging import staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CHAR_DISTANCE = 0.19
# Short texts stray further by chance: their limit is higher by
# SHORT_TEXT_STRAY over the square root of their words.
MAX_WORD_DISTANCE = 0.2
SHORT_TEXT_STRAY = 0.8
# How much nearer another language must be, and how many texts must speak for it.
OTHER_LANGUAGE_MARGIN = 0.05
MIN_LANGUAGE_TEXTS = 20

# Very common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it was for on are with as be this by at or from an "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur "
    "el los se del las con no una su al lo como más pero sus"
).split()
COMMON = {w.encode(): i for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
# Any large odd numbers, to make one hash of three.
WINDOW_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
CLASSES = ("lower", "upper", "other in words", "white", "stop", "mark", "symbol")


@cache
def _class_of() -> np.ndarray:
    """Character class of every code point of the basic plane."""
    def one(c: str) -> int:
        kind = unicodedata.category(c)
        if kind in ("Ll", "Lu"):
            return int(kind == "Lu")
        if c in ".,":
            return 4
        return {"L": 2, "M": 2, "N": 2, "Z": 3, "C": 3, "P": 5}.get(kind[0], 6)
    table = np.array([one(chr(i)) for i in range(1 << 16)], np.uint8)
    table[list(SYMBOLS)] = 6
    return table


def _hashes(parts: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, parts), np.int64).view(np.uint64)


def measure(text: bytes) -> tuple:
    """Counts of one UTF-8 text: words, characters in words, symbols, lines
    equal to an earlier one, words in repeated three-word windows, and the
    histograms of character classes and common words, all other words last.

    Long texts are read in blocks; of their words and lines, only 64-bit
    hashes stay in memory."""
    classes, common = np.zeros(len(CLASSES), np.int64), np.zeros(len(COMMON) + 1, np.int64)
    n_white = n_symbols = n_chars = 0
    hashes = []
    for block in blocks(text):
        codes = np.frombuffer(block.decode().encode("utf-32-le"), np.uint32)
        ascii_counts = np.bincount(codes[codes < 128], minlength=128)
        n_chars += len(codes)
        n_white += int(ascii_counts[list(WHITE)].sum())
        n_symbols += int(ascii_counts[list(SYMBOLS)].sum())
        classes += np.bincount(_class_of()[np.minimum(codes, 0xFFFF)], minlength=len(CLASSES))
        hashes.append(_hashes(block.split()))
        for word, n in Counter(block.lower().split()).items():
            common[COMMON.get(word, -1)] += n
    words = np.concatenate(hashes)
    lines = np.concatenate([_hashes(x for x in block.split(b"\n") if x.strip()) for block in blocks(text, LINE_END)])
    windows = words[:-2] * WINDOW_FACTORS[0] + words[1:-1] * WINDOW_FACTORS[1] + words[2:]
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    covered = np.zeros(len(words), bool)
    for at in (order[same], order[same + 1]):
        for i in range(3):
            covered[at + i] = True
    return (len(words), n_chars - n_white, n_symbols, len(lines) - len(np.unique(lines)), int(covered.sum()), classes, common)


def _measures(docs: DataFrame, subject: Column, text_col: str, lang_col: str) -> DataFrame:
    """``subject`` and the measures of each row."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    histograms = ["classes", "common"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = list(zip(*(measure(t.as_py()) for t in b.column("text")))) or [()] * 7
            columns = [pa.array(r, pa.int64()) for r in rows[:5]]
            columns += [pa.array([h.tolist() for h in r], pa.list_(pa.int64())) for r in rows[5:]]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *columns], [*b.schema.names[:-1], *counts, *histograms])

    rows = docs.select(subject, F.col(lang_col).cast("string").alias("language"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    schema = T.StructType(rows.schema.fields[:-1] + [T.StructField(n, T.LongType()) for n in counts]
                          + [T.StructField(n, T.ArrayType(T.LongType())) for n in histograms])
    return rows.mapInArrow(run, schema)


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return F.transform(counts, lambda n: n / total)


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    term = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a))
    return F.sqrt(F.abs(F.aggregate(both, F.lit(0.0), lambda s, x: s + x) / 2))  # rounding can give a tiny negative sum


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  with_documents: bool = False) -> DataFrame:
    """Measures and verdict per row of ``docs``.

    Returns ``id_col``, or on request the whole row as ``document`` (so that
    filtering needs no join back to the texts), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    ``MIN_WORDS`` words, or over half of them in repeated windows),
    ``char_distance``, ``word_distance`` and ``kept``.  References come
    from all documents of a language that pass the base rules: the median of
    each character class, so that odd texts don't shift it, and the mean of
    each word's share.  NULL is a language of its own, but may be a mix of several:
    there only the share of common words as a whole is compared.  A text whose words
    are clearly nearer to another language than to its own fails.  Texts with fewer
    than ``MIN_WORDS`` words have no word distance.  NULL and empty texts fail; repeated rows are judged alike; other columns are ignored."""
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    subject = F.struct("*").alias("document") if with_documents else F.col(id_col)
    rows = staged(_measures(docs, subject, text_col, lang_col).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated), "text-measures")
    shares = rows.withColumns({"chars": F.when(F.col("n_words") > 0, _shares(F.col("classes"))),
                               "words": F.when(F.col("n_words") >= MIN_WORDS, _shares(F.col("common")))})
    references = staged(shares.where("NOT base_failed").groupBy(F.col("language").alias("of")).agg(
        F.count("*").alias("n_texts"),
        F.array(*(F.percentile_approx(F.get("chars", F.lit(i)), 0.5, 1000) for i in range(len(CLASSES)))).alias("usual_chars"),
        F.array(*(F.avg(F.get("words", F.lit(i))) for i in range(len(COMMON) + 1))).alias("usual_words")), "language-references")
    references = references.withColumn("usual_chars", _shares(F.col("usual_chars")))
    compared = lambda words: F.when(F.col("language").isNull(), F.array(1 - F.get(words, F.lit(len(COMMON))), F.get(words, F.lit(len(COMMON))))).otherwise(F.col(words))
    known = references.where(F.col("of").isNotNull() & (F.col("n_texts") >= MIN_LANGUAGE_TEXTS)).agg(
        F.collect_list(F.struct("of", "usual_words")).alias("known"))  # one row, as long as the list of languages
    others = F.filter("known", lambda k: k["of"] != F.col("language"))
    nearest = F.array_min(F.transform(others, lambda k: distance(F.col("words"), k["usual_words"])))
    judged = shares.join(references, F.col("language").eqNullSafe(F.col("of")), "left").crossJoin(F.broadcast(known)).withColumns({
        "char_distance": distance(F.col("chars"), F.col("usual_chars")),
        "word_distance": distance(compared("words"), compared("usual_words")),
        "other_distance": nearest})
    usual = (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHAR_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE + SHORT_TEXT_STRAY / F.sqrt("n_words")) & (
        F.coalesce(F.col("word_distance") - F.col("other_distance"), F.lit(0.0)) <= OTHER_LANGUAGE_MARGIN)
    return judged.select("document" if with_documents else id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "char_distance", "word_distance", (~F.col("base_failed") & usual).alias("kept"))
