"""Sharding, mixing and packing on small made-up documents."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelstar.llm.mixing import mix_sources, source_targets, word_count
from parcelstar.llm.packing import WordIds, best_fit, pack_documents, pack_sequences
from parcelstar.llm.sharding import assign_shards, cut_points


def test_cuts_have_the_smallest_largest_run():
    rng = random.Random(2)
    for _ in range(60):
        sizes = np.array([rng.choice([1, 2, 3, 9, 40]) for _ in range(rng.randrange(1, 9))])
        shards = rng.randrange(1, 5)
        runs = lambda cuts: [int(sizes[a:b].sum()) for a, b in zip([0, *cuts], [*cuts, len(sizes)])]
        best = min(max(runs(c)) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        cuts = cut_points(sizes, shards).tolist()
        assert len(cuts) == shards and cuts[-1] == len(sizes) and sorted(cuts) == cuts
        assert max(runs(cuts[:-1])) == best


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(4)
    texts = ["copy" * 30] * 60 + ["é" * rng.randrange(400) for _ in range(1500)] + [None, "", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = assign_shards(docs, 8).collect()
    shards = defaultdict(list)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        shards[r.shard].append(r)
    assert len(rows) == len(texts) and sorted(shards) == list(range(8))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r.size for r in s) for s in shards.values()]
    largest = max(sum(r.size for r in rows if r.text_crc32 == c) for c in {r.text_crc32 for r in rows})
    assert max(sizes) - min(sizes) <= largest
    where = defaultdict(set)
    for r in rows:
        where[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(s) == 1 for s in where.values())
    assert assign_shards(docs.limit(0), 8).count() == 0


def _plain_targets(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total >= limit * sizes[s]]
        if not over:
            return out | {s: left * weight[s] / total for s in open_}
        for s in over:
            out[s] = limit * sizes[s]
        open_ -= set(over)
        left -= sum(out[s] for s in over)
    return out


def test_targets_are_shared_by_weight(spark):
    for sizes in ({"a": 100, "b": 5000, "c": 900, "é": 0, None: 77}, {"a": 0}, {"a": 10}, {f"s{i}": 10 ** (i % 5) for i in range(23)}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(_plain_targets(sizes))


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(3000)]
    rows += [(3001, None, "a", "x"), (3002, "", "only empty", "x"), (None, "some words", "b", "x"), (7, rows[7][1], rows[7][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    mixed = mix_sources(docs)
    got = mixed.select("document.doc_id", "document.source", word_count(mixed["document.text"]).alias("size"),
                       "source_size", "target", "copies", "share").collect()
    assert len(got) == len(rows)
    taken, sizes = Counter(), Counter()
    for r in got:
        assert 0 <= r.copies + r.share <= 2 and 0 <= r.share < 1
        taken[r.source] += r.copies * r.size + round(r.share * r.size)
        sizes[r.source] += r.size
    targets = _plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert abs(taken[r.source] - r.target) <= 1
    again = mix_sources(docs.repartition(7)).select("document.doc_id", "copies").collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in mixed.select("document.doc_id", "copies").collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_best_fit_fills_bins():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 400, 5000)
    bins = best_fit(lengths, 1000)
    assert sorted(i for b in bins for i in b) == list(range(5000))
    assert max(lengths[b].sum() for b in bins) <= 1000
    assert len(bins) <= -(-lengths.sum() // 1000) + 1


def test_packed_documents_round_trip(spark):
    rng = random.Random(8)
    words = ["The", "the,", "ÉCOLE", "don't", "x<|endoftext|>y", "<|ENDOFTEXT|>", "naïve", "a b", "12.5", "zebra", "ΑΣ", "é"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 50, 400]))) for _ in range(300)]
    texts += [None, "", "\n\t ", "word " * 9000, texts[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences, seen = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id].append(r)
    assert sorted(seen) == list(range(len(texts)))
    for i, pieces in seen.items():
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        pieces.sort(key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in pieces] == [(k, 4096 * k) for k in range(-(-len(ids) // 4096))]
        for r in pieces:
            part = ids[r.start:r.start + 4096]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    total = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
        total += end
    assert len(sequences) <= -(-total // 4096) + 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_pieces_that_never_fit_together(spark):
    pieces = spark.createDataFrame([(i, 60 + i % 40) for i in range(3000)], "item long, length long").repartition(6)
    rows = pack_sequences(pieces, 100).collect()
    assert len(rows) == 3000 and len({r.sequence_id for r in rows}) == 3000 and {r.offset for r in rows} == {0}


def test_pieces_ordered_by_length_fill_sequences(spark):
    ordered = spark.range(60_000, numPartitions=1).selectExpr("id", "if(id < 30000, 2500L, 1500L) AS length")
    rows = pack_sequences(ordered, 4000, items_at_once=3000)
    assert rows.count() == 60_000
    assert rows.select("sequence_id").distinct().count() <= 30_300


def test_word_ids_equal_the_whole_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's DON'T naïve, ÉTÉ... straße.). x×y a_b $$$ 12a é́ ÿŸ ẞ İx ﬁn 漢字 ___é word*** 'tis l'été"
    ids = np.frombuffer(WordIds(path).of_text(text.encode()), "<u4").tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
