"""A text classifier on averaged subword embeddings.

Words and runs of two to four bytes are hashed into buckets, each bucket has
a learned vector, and a document is the average of its buckets' vectors,
followed by a softmax over the two classes.  Training is plain stochastic
gradient descent in numpy on a bounded sample of labelled documents; scoring
runs over whole texts on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.staging import staged

BUCKETS = 1 << 15
DIMENSIONS = 8
TRAINING_ROWS = 4000
EPOCHS = 12
BATCH_ROWS = 32
LEARNING_RATE = 4.0
RUNS = (2, 3, 4)
_MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 20
_POWERS = np.cumprod(np.full(256, 1_000_003, np.uint64))


def features(text: bytes | None) -> np.ndarray:
    """The bucket of every word and every short run of bytes of a text."""
    data = np.frombuffer(text or b"", np.uint8)
    codes = data.astype(np.uint64)
    hashes = []
    for n in RUNS:
        run = np.full(max(0, len(data) - n + 1), n, np.uint64)
        for i in range(n):
            run = (run << np.uint64(8)) | codes[i:len(data) - n + 1 + i]
        hashes.append(run)
    inside = data > 32
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if len(starts):
        place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff([0, *starts, len(data)]))
        hashes.append(np.add.reduceat(codes * inside * _POWERS[np.minimum(place, 255)], starts))
    return (np.concatenate(hashes) * _MIX >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def _chunks(text: bytes) -> Iterator[bytes]:
    """A long text in parts of bounded size, cut at spaces where there are any."""
    at = 0
    while at < len(text):
        end = at + CHUNK_BYTES
        if end < len(text):
            end = text.rfind(b" ", at + 1, end) + 1 or end
        yield text[at:end]
        at = end


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs of a trained network: since averaging is linear,
    one number per bucket, the difference of the two classes' outputs."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        """Probability of class 1; a text without features has the bias alone."""
        total, n = 0.0, 0
        for part in _chunks(text or b""):
            found = features(part)
            total, n = total + float(self.weights[found].sum(dtype=np.float64)), n + len(found)
        logit = self.bias + total / max(1, n)
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> QualityModel:
    """Fit the network to ``(buckets, shares, label)`` rows, where shares
    add up to 1.  Without rows the model answers one half."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * -(-len(rows) // BATCH_ROWS)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), BATCH_ROWS):
            batch = [rows[i] for i in order[at:at + BATCH_ROWS]]
            shares = np.zeros((len(batch), BUCKETS), np.float32)
            for i, (buckets, share, _) in enumerate(batch):
                shares[i, buckets] = share
            hidden = shares @ vectors
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), [label for *_, label in batch]] -= 1
            error *= LEARNING_RATE * (1 - step / steps) / len(batch)
            back = error @ output.T
            output -= hidden.T @ error
            bias -= error.sum(axis=0)
            vectors -= BUCKETS ** 0.5 * (shares.T @ back)  # a bucket's share of a text is small
            step += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on the documents of at most ``training_rows`` rows of
    ``labels``, chosen by a hash of their id.  Labels other than 0 and 1
    don't count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [np.unique(features(t.as_py()), return_counts=True) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array([x[i].astype("<i4").tobytes() for x in found], pa.binary()) for i in (0, 1)),
                 b.column(2)], ["id", "buckets", "counts", "label"])

    chosen = staged(labels.where(F.col(label_col).isin(0, 1)).orderBy(F.xxhash64(id_col), id_col, label_col)
                    .limit(training_rows).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")),
                    "training-labels")
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(chosen, "id")
    rows = labelled.select(F.col("id").cast("string"), "text", "label").mapInArrow(run, "id string, buckets binary, counts binary, label int").collect()
    sparse = []
    for r in sorted(rows, key=lambda r: (r.id or "", r.label)):
        counts = np.frombuffer(r.counts, "<i4").astype(np.float32)
        sparse.append((np.frombuffer(r.buckets, "<i4"), counts / max(1.0, counts.sum()), r.label))
    return train(sparse)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` per row of ``docs``: the probability, from the
    whole text alone, that its quality is 1.  NULL and empty texts get the
    model's bias; repeated rows score alike; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = pa.array([model.score(t.as_py()) for t in b.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([b.column(0), scores], [id_col, "score"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double"
    return docs.select(id_col, F.col(text_col).cast("binary").alias("text")).mapInArrow(run, schema)
