"""Quality scores from random-indexing word vectors and a small neural network.

Every token has a sparse random index vector; a token's word vector is the sum of
the index vectors of its neighbours over the whole corpus.  A document is pooled
into the mean and spread of its word vectors and how alike neighbours are, and a
two-layer network, calibrated by a temperature, turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import LETTERS, SPACED, Texts, slices, words
from courtside.session import ship_package

#: Tokens are hashed into so many word vectors of so many dimensions.
BITS, DIMENSIONS = 14, 32
#: Signed ones in an index vector.
ONES = 4
#: The table of word vectors is summed in so many parts.
PARTS = 32
HIDDEN = 24
SAMPLE = 12_000


class Network(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.first + self.first_bias)
        return hidden @ self.second + self.second_bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of runs of letters and runs of symbols, in text order."""
    found = [words(texts, marks, lower=False) for marks in (LETTERS, SPACED & ~LETTERS)]
    order = np.argsort(np.concatenate([f.start for f in found]), kind="stable")
    return (np.concatenate([f.row for f in found])[order], np.concatenate([f.hashes for f in found])[order])


def neighbour_sums(row: np.ndarray, token: np.ndarray) -> np.ndarray:
    """The flat table of word vectors that these tokens add up to."""
    place = (token >> np.uint64(64 - BITS)).astype(np.int64) * DIMENSIONS
    near = row[1:] == row[:-1]
    total = np.zeros(DIMENSIONS << BITS)
    for k in range(ONES):
        bits = (token >> np.uint64(8 * k)).astype(np.int64)
        dimension, sign = bits % DIMENSIONS, 1.0 - 2 * (bits >> 7 & 1)
        total += np.bincount(place[1:][near] + dimension[:-1][near], sign[:-1][near], len(total))
        total += np.bincount(place[:-1][near] + dimension[1:][near], sign[1:][near], len(total))
    return total


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors (rows of a fixed table) from all texts of ``docs``."""
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS << BITS)
        for batch in batches:
            for texts in slices(batch.column(0), 1 << 22):
                total += neighbour_sums(*tokens(texts))
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PARTS), pa.int32()),
                 pa.array([x.astype(np.float32).tobytes() for x in np.split(total, PARTS)], pa.binary())],
                names=["part", "sums"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DIMENSIONS << BITS) // PARTS)
        for batch in parts:
            for x in batch.column(1):
                total += np.frombuffer(x.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()),
                                          pa.array([total.tobytes()], pa.binary())], names=["part", "sums"])

    table = np.zeros((PARTS, (DIMENSIONS << BITS) // PARTS))
    sums = docs.select("text").mapInArrow(read, "part int, sums binary").groupBy("part").applyInArrow(
        add, "part int, sums binary")
    for r in sums.collect():
        table[r.part] = np.frombuffer(r.sums)
    table = table.reshape(-1, DIMENSIONS)
    table = np.sign(table) * np.log1p(np.abs(table))
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """One row of features a text: mean and deviation of word vectors, their mean
    likeness to the next one and the share of equal neighbours; zeros without tokens."""
    n = texts.last - texts.first
    row, token = tokens(texts)
    out = np.zeros((n, 2 * DIMENSIONS + 3))
    if not len(row):
        return out
    v = vectors[token >> np.uint64(64 - BITS)]
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    some, count = row[first], np.diff(np.r_[first, len(row)])[:, None]
    mean = np.add.reduceat(v, first) / count
    out[some, :DIMENSIONS] = mean
    out[some, DIMENSIONS:-3] = np.sqrt(np.maximum(np.add.reduceat(v * v, first) / count - mean * mean, 0))
    near = row[1:] == row[:-1]
    pairs = np.maximum(np.bincount(row, minlength=n) - 1, 1)
    out[:, -3] = np.bincount(row[1:], (v[1:] * v[:-1]).sum(axis=1) * near, n) / pairs
    out[:, -2] = np.bincount(row[1:], (token[1:] == token[:-1]) & near, n) / pairs
    skip = (row[2:] == row[:-2]) & (token[2:] == token[:-2])
    out[:, -1] = np.bincount(row[2:], skip, n) / pairs
    return out


def fit(x: np.ndarray, labels: np.ndarray, epochs: int = 60, seed: int = 1) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the others.

    Without rows of both labels every text gets the share of label 1."""
    share = (labels.sum() + 1e-3) / (len(labels) + 1)
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    net = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
           np.array(np.log(share / (1 - share)))]
    if len(set(labels.tolist())) < 2:
        return Network(np.zeros(width), np.ones(width), *net, 1.0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - mean) / scale
    held = np.arange(len(x)) % 5 == 0
    learned, steps = np.flatnonzero(~held), 0
    m, s = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    net[2] = rng.normal(0, HIDDEN ** -0.5, HIDDEN)
    for _ in range(epochs):
        order = rng.permutation(learned)
        for at in range(0, len(order), 128):
            batch, steps = order[at:at + 128], steps + 1
            hidden = np.tanh(z[batch] @ net[0] + net[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ net[2] + net[3], -30, 30))) - labels[batch]) / len(batch)
            back = error[:, None] * net[2] * (1 - hidden * hidden)
            slopes = [z[batch].T @ back + 1e-4 * net[0], back.sum(axis=0), hidden.T @ error + 1e-4 * net[2], error.sum()]
            for k, g in enumerate(slopes):
                m[k] = 0.9 * m[k] + 0.1 * g
                s[k] = 0.999 * s[k] + 0.001 * g * g
                net[k] = net[k] - 3e-3 * (m[k] / (1 - 0.9**steps)) / (np.sqrt(s[k] / (1 - 0.999**steps)) + 1e-8)
    network = Network(mean, scale, *net, 1.0)
    logits, sign = network.logits(x[held]), 2 * labels[held] - 1
    heats = np.geomspace(0.5, 8, 60)
    loss = [np.logaddexp(0, -sign * logits / t).mean() for t in heats]
    return network._replace(temperature=float(heats[int(np.argmin(loss))]))


def _pooled(docs: DataFrame, vectors: np.ndarray, extra: str, schema: str, finish) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                rest = batch.slice(texts.first, texts.last - texts.first).columns[1:]
                yield pa.RecordBatch.from_arrays([*rest, finish(pool(texts, shared.value))],
                                                 names=[*extra.split(","), "out"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in extra.split(","))
    return docs.select("text", *extra.split(",")).mapInArrow(read, f"{kinds}, out {schema}")


def train(examples: DataFrame, docs: DataFrame, vectors: np.ndarray, sample: int = SAMPLE) -> Network:
    """Fit on ``docs`` (doc_id, text) that ``examples`` (doc_id, label 0 or 1) label.

    At most ``sample`` examples are used, those with the least hash of their id.
    Null ids, labels and texts are no examples."""
    ship_package(docs.sparkSession)
    chosen = (examples.where("doc_id is not null and label is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    # The sample has a fixed bound, so it is sent to the documents, not they to it.
    labelled = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = sorted(_pooled(labelled, vectors, "doc_id,label", "binary",
                          lambda x: pa.array([v.tobytes() for v in x], pa.binary())).collect())
    x = np.array([np.frombuffer(r.out) for r in rows]).reshape(len(rows), 2 * DIMENSIONS + 3)
    return fit(x, np.array([r.label for r in rows], float))


def score(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """(doc_id, score) of every row; a null text scores like an empty one."""
    ship_package(docs.sparkSession)
    return _pooled(docs, vectors, "doc_id", "double",
                   lambda x: pa.array(network.probabilities(x))).withColumnRenamed("out", "score")
