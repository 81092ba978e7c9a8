"""Tokenized documents packed into training sequences of a fixed size.

Documents are dealt out at random and packed best-fit in each task.  Sequences that come out
nearly full are finished; the others go on, as items of their combined
length, to fewer and fewer tasks until one task has tried them all.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelstar.llm.staging import staged

SEQUENCE_TOKENS = 4096
END_ID = 1
FULL_SHARE = 0.99
FAN_IN = 16
ITEMS_AT_ONCE = 400_000
PASSED_ON = 1024
# A worker keeps the ids of so many words, and of so many bytes of words and ids.
CACHED_WORDS = 2_000_000
CACHED_BYTES = 1 << 27


def _packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of a piece of text
    between ASCII white space; new ones are tokenized when first asked for.

    Suits tokenizers that drop white space and never join across it, where
    a text's ids are those of its words in a row."""

    # Letters of Latin-1 in lower case, then marks other than the apostrophe.
    LETTERS = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
    # Byte-level models know a byte as a visible character: itself, or one after U+0100.
    HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    VISIBLE = {b: 256 + i for i, b in enumerate(HIDDEN)}

    def __init__(self, path: str):
        super().__init__()
        self.held_bytes = 0
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = self._takes_words_lower_cased()

    def _takes_words_lower_cased(self) -> bool:
        """Whether words of letters go into the model in lower case and as bytes."""
        words = ["abcdefghijklmnopqrstuvwxyz", "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)])), "naïveté"]
        return all(self._whole(w) == self._direct(word) for word in words for w in (word, "".join(
            c.upper() if c not in "ßÿ" else c for c in word))) and self._whole("é$$.") == self._direct("é") + self._whole("$$.")

    def _whole(self, word: str) -> bytes:
        return _packed_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _direct(self, word: str) -> bytes:
        """The ids of a word of lower-case letters, five times faster."""
        seen = word if word.isascii() else word.encode().decode("latin-1").translate(self.VISIBLE)
        return _packed_ids([t.id for t in self.tokenizer.model.tokenize(seen)])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS or self.held_bytes > CACHED_BYTES:
            self.clear()
            self.held_bytes = 0
        text = word.decode()
        lower = text.lower()
        simple = self.LETTERS.fullmatch(lower) if self.plain else None
        if simple and simple[2]:
            ids = self[simple[1].encode()] + self[simple[2].encode()]
        elif simple and lower != text:
            ids = self[lower.encode()]
        else:
            ids = self._direct(text) if simple else self._whole(text)
        self[word] = ids
        self.held_bytes += len(word) + len(ids)
        return ids

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_known: dict[str, WordIds] = {}  # kept from task to task of a Python worker


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut into pieces of at most
    ``size``: ``(id_col, piece, start, length, ids_crc32)`` and, on request,
    the ids themselves as little-endian 32-bit numbers."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _known.get(tokenizer_path) or _known.setdefault(tokenizer_path, WordIds(tokenizer_path))
        for b in batches:
            row, rows, ids = [], [], []
            for i, text in enumerate(b.column(1)):
                tokens = words.of_text(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(tokens), 4 * size)):
                    part = tokens[at:at + 4 * size]
                    row.append(i)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    ids += [part] * with_ids
            piece, start, length, crc = (pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))) if rows else [pa.array([], pa.int32())] + [
                pa.array([], pa.int64())] * 3
            columns = [b.column(0).take(pa.array(row, pa.int32())), piece, start, length, crc]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * with_ids, names)

    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, "
              "ids_crc32 long" + ", ids binary" * with_ids)
    return docs.select(id_col, F.col(text_col).cast("binary").alias("text")).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of item numbers; each item, longest first, goes to the open bin
    with the least room that holds it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r: a bin with room r is open
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


def _merge(items: pa.Table, size: int) -> pa.Table:
    """Items (``length``, ``members`` with their offsets) packed into bins."""
    lengths = items["length"].to_numpy()
    members = items["members"].combine_chunks()
    starts = members.offsets.to_numpy()
    bins = best_fit(lengths, size)
    order = np.fromiter((i for b in bins for i in b), np.int64)
    in_bin = np.array([len(b) for b in bins])
    ends = np.cumsum(lengths[order])
    before = ends - lengths[order]
    first = np.cumsum(in_bin) - in_bin
    base = before - np.repeat(before[first], in_bin)  # each item's place in its bin
    counts = np.diff(starts)[order]
    taken = np.repeat(starts[:-1][order] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    flat = members.values.take(pa.array(taken))
    offset = pa.array(flat.field("offset").to_numpy() + np.repeat(base, counts))
    fields = [flat.type.field(i) for i in range(flat.type.num_fields)]
    flat = pa.StructArray.from_arrays([offset if f.name == "offset" else flat.field(f.name) for f in fields], fields=fields)
    edges = np.concatenate([[0], np.cumsum(np.add.reduceat(counts, first))])
    return pa.table([pa.array(np.add.reduceat(lengths[order], first)),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), flat, type=members.type)],
                    schema=items.schema)  # so that bins can be packed again with further items


def _pack(items: DataFrame, size: int, turn: int, last: bool, items_at_once: int, passed_on: int) -> DataFrame:
    """One round: every task packs its items, numbers the bins and tells
    which are done."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (turn << 58) + (TaskContext.get().partitionId() << 34)

        def packed(final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, number
            bins = _merge(pa.Table.from_batches(waiting).select(["length", "members"]), size)
            length = bins["length"].to_numpy()
            done = length >= FULL_SHARE * size
            open_bins = np.flatnonzero(~done)
            done[open_bins[np.argsort(length[open_bins], kind="stable")][passed_on:]] = True
            if final and last:
                done[:] = True
            numbers = np.arange(number, number + bins.num_rows)
            number += bins.num_rows
            out = bins.append_column("done", pa.array(done)).append_column("sequence_id", pa.array(numbers))
            waiting = [] if final else out.filter(pa.array(~done)).select(["length", "members"]).to_batches()
            yield from (out if final else out.filter(pa.array(done))).combine_chunks().to_batches()

        waiting: list[pa.RecordBatch] = []
        for b in batches:
            if b.num_rows:
                waiting.append(b.select(["length", "members"]))
            if sum(w.num_rows for w in waiting) >= items_at_once:
                yield from packed(False)
        if waiting:
            yield from packed(True)

    members = items.schema["members"].dataType.simpleString()
    return items.mapInArrow(run, f"length long, members {members}, done boolean, sequence_id long")


def pack_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS, items_at_once: int = ITEMS_AT_ONCE,
                   passed_on: int = PASSED_ON) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence of at
    most ``size`` tokens holds the piece, and where.

    Pieces are shuffled first, so that each task, and each part of its rows that
    it packs at once, holds the same mix of lengths, however the input is ordered.

    ``pieces`` has a ``length`` of 1 to ``size`` per row; rows may repeat and
    other columns stay as they are.  A task packs
    ``items_at_once`` pieces at a time, which bounds its memory, and hands its
    ``passed_on`` emptiest unfinished sequences on; any others are finished as
    they are, so nothing is left out.  Measured on 1.2 million pieces of three
    mixes of lengths, three parts take at most 0.03 % more sequences than one."""
    names = pieces.columns
    mixed = pieces.hint("repartition").sortWithinPartitions(F.rand(1))
    rows = mixed.select(F.col("length"), F.array(F.struct(*names, F.lit(0).cast("long").alias("offset"))).alias("members"))
    tasks, finished = None, None
    for turn in count():
        last = tasks == 1
        bins = staged(_pack(rows, size, turn, last, items_at_once, passed_on), "packed-sequences")
        finished = bins.where("done") if finished is None else finished.union(bins.where("done"))
        if last:
            break
        tasks = max(1, (tasks or bins.sparkSession.sparkContext.defaultParallelism * FAN_IN) // FAN_IN)
        rows = bins.where("NOT done").select("length", "members").repartition(tasks)
    return (finished.select("sequence_id", F.explode("members").alias("m"))
            .select(*(F.col(f"m.`{n}`") for n in names), "sequence_id", "m.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: ``(id_col, piece, start,
    length, ids_crc32, sequence_id, offset)``.

    The tokenizer is a file of the ``tokenizers`` library, by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names, and must
    drop white space.  NULL and empty texts give one piece with ``end_id``
    alone; a document that repeats is packed again."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(staged(token_pieces(docs, path, id_col, text_col, size, end_id), "token-pieces"), size)
