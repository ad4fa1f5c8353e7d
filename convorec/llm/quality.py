"""Quality scores: a factorisation machine over hashed words and text structure.

Each text becomes a sparse vector: its distinct words, hashed to `WORD_BUCKETS`
buckets with weights that fall with the text's length, plus statistics of its
structure and size, each put into one of a few bins. The machine models every pair
of features through `FACTORS` latent factors. Scoring takes time linear in the
number of features, because the sum over all pairs equals half the difference
between the square of a sum and a sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convorec.llm.shared import map_batches
from convorec.llm.textblocks import Block, blocks, words

WORD_BUCKETS = 1 << 15
BINS = 16
FACTORS = 8
STATISTICS = ("characters", "words", "word length", "capitals", "digits", "marks", "bars", "lines",
              "distinct words", "most frequent word", "repeated neighbours")
FEATURES = WORD_BUCKETS + BINS * len(STATISTICS)


@dataclass
class QualityModel:
    """Bias, linear weights and latent factors of the machine."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray


def _share(block: Block, mask: np.ndarray) -> np.ndarray:
    """Number of marked bytes of each text."""
    return np.diff(np.concatenate(([0], np.cumsum(mask)))[block.offsets])


def features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse vectors of a block: feature numbers, values and the text of each, by text."""
    found = words(block)
    n = np.diff(found.bounds)
    text = np.repeat(np.arange(len(block)), n)
    bucket = (found.hashes >> np.uint64(49)).astype(np.int64)
    key, count = np.unique(text * WORD_BUCKETS + bucket, return_counts=True)
    owner, bucket = key // WORD_BUCKETS, key % WORD_BUCKETS
    distinct = np.bincount(owner, minlength=len(block))
    top = np.zeros(len(block), dtype=np.int64)
    np.maximum.at(top, owner, count)
    same = np.zeros(len(text), dtype=bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
    data, size, some = block.data, np.diff(block.offsets), np.maximum(n, 1)
    chars = np.maximum(size, 1)
    letters = ((data | 32) >= 0x61) & ((data | 32) <= 0x7A) | (data >= 0x80)
    digits = (data >= 0x30) & (data <= 0x39)
    ratios = (
        np.log2(1 + size) / 20, np.log2(1 + n) / 17, size / some / 24,
        _share(block, (data >= 0x41) & (data <= 0x5A)) / chars, _share(block, digits) / chars * 4,
        _share(block, ~letters & ~digits & (data > 0x20)) / chars * 2, _share(block, data == 0x7C) / some,
        np.log2(1 + _share(block, data == 0x0A)) / 12,
        distinct / some, top / some, np.bincount(text, same, minlength=len(block)) / some,
    )
    bins = np.stack([np.clip(r * BINS, 0, BINS - 1).astype(np.int64) + WORD_BUCKETS + BINS * k
                     for k, r in enumerate(ratios)], axis=1)
    number = np.concatenate((bucket, bins.ravel()))
    value = np.concatenate((1 / np.sqrt(distinct)[owner], np.full(bins.size, 0.5)))
    owner = np.concatenate((owner, np.repeat(np.arange(len(block)), bins.shape[1])))
    order = np.argsort(owner, kind="stable")
    return number[order], value[order].astype(np.float32), owner[order]


def margins(model: QualityModel, number: np.ndarray, value: np.ndarray, starts: np.ndarray):
    """The machine's output for each text, and the per-text factor sums that its gradient needs."""
    weighted = model.factors[number] * value[:, None]
    sums = np.add.reduceat(weighted, starts)
    squares = np.add.reduceat((weighted * weighted).sum(axis=1), starts)
    linear = np.add.reduceat(model.linear[number] * value, starts)
    return model.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), sums


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
          max_documents: int = 12_000, epochs: int = 6, seed: int = 7) -> QualityModel:
    """Fit the machine on labelled documents.

    At most `max_documents` labelled ids, chosen by the hash of the id, take part,
    so training costs the same at any corpus size; their vectors (not texts) reach
    the driver. Rows with a null id or label are left out; of several labels for an
    id the largest counts. Without any label every text scores one half.
    """
    chosen = (labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(id).alias("id")).agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_documents))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def vectors(batch: pa.RecordBatch):
        for block in blocks(batch.column(0)):
            number, value, owner = features(block)
            cuts = np.searchsorted(owner, np.arange(len(block) + 1))
            as_lists = lambda x, kind: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, kind))
            yield {"label": batch.column(1).slice(block.first, len(block)), "key": batch.column(2).slice(block.first, len(block)),
                   "number": as_lists(number, pa.int32()), "value": as_lists(value, pa.float32())}

    table = map_batches(rows.select("text", "label", F.xxhash64("id", "text").alias("key")), vectors,
                        "label double, key bigint, number array<int>, value array<float>").toArrow().sort_by("key")
    rng = np.random.default_rng(seed)
    model = QualityModel(0.0, np.zeros(FEATURES, dtype=np.float32),
                         rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
    y = table["label"].to_numpy()
    if not len(y):
        return QualityModel(0.0, model.linear, np.zeros_like(model.factors))
    model.bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    numbers, values = table["number"].combine_chunks(), table["value"].combine_chunks()
    cuts = numbers.offsets.to_numpy()
    numbers, values = numbers.values.to_numpy(), values.values.to_numpy()
    # Adaptive steps (AdaGrad) on small batches of texts.
    seen_linear, seen_factors = np.full(FEATURES, 1e-3, np.float32), np.full((FEATURES, FACTORS), 1e-3, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), 64):
            batch = order[at : at + 64]
            size = cuts[batch + 1] - cuts[batch]
            starts = np.concatenate(([0], np.cumsum(size)[:-1]))
            place = np.repeat(cuts[batch] - starts, size) + np.arange(size.sum())
            number, value = numbers[place], values[place]
            out, sums = margins(model, number, value, starts)
            error = (1 / (1 + np.exp(-out)) - y[batch]).astype(np.float32) / len(batch)
            own = np.repeat(error, size) * value
            pull = own[:, None] * (np.repeat(sums, size, axis=0) - model.factors[number] * value[:, None])
            used, inverse = np.unique(number, return_inverse=True)
            linear = np.bincount(inverse, own) + 1e-5 * model.linear[used]
            factors = np.stack([np.bincount(inverse, pull[:, k]) for k in range(FACTORS)], axis=1) + 1e-5 * model.factors[used]
            seen_linear[used] += linear**2
            seen_factors[used] += factors**2
            model.linear[used] -= 0.1 * linear / np.sqrt(seen_linear[used])
            model.factors[used] -= 0.03 * factors / np.sqrt(seen_factors[used])
            model.bias -= 0.1 * float(error.sum())
    return model


def score(docs: DataFrame, model: QualityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability of label 1 for every text: (id, score), one row per input row.

    A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.linear, model.factors))
    kind = docs.schema[id].dataType.simpleString()

    def predict(batch: pa.RecordBatch):
        for block in blocks(batch.column(1)):
            number, value, owner = features(block)
            out, _ = margins(QualityModel(*shared.value), number, value, np.searchsorted(owner, np.arange(len(block))))
            yield {"id": batch.column(0).slice(block.first, len(block)), "score": 1 / (1 + np.exp(-out.astype(float)))}

    out = map_batches(docs.select(F.col(id), F.col(text)), predict, f"id {kind}, score double")
    return out.withColumnRenamed("id", id)
