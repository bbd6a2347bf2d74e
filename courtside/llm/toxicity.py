"""Toxicity scores from a factorization machine over hashed terms.

Terms are a document's distinct words and the first letters of its words, hashed
into a fixed number of columns.  Besides a weight, every term has a short vector;
the products of vectors let the model learn that two terms are toxic together.
The model is fitted on a bounded sample of labelled documents and small enough
to be sent to every task; scoring is one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from courtside.llm.text import LETTERS, Texts, annotate, distinct, slices, words
from courtside.session import ship_package

BITS = 18
FACTORS = 4
#: Letters of a word's beginning that make terms of their own.
PREFIXES = (4, 6)
SAMPLE = 10_000
#: Spread of the factors before the first step.
START = 0.1


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def terms(texts: Texts, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, column) of the terms of a slice, only ``known`` columns if given."""
    found = words(texts, LETTERS)
    column = np.concatenate([found.hashes, *(found.prefix(n) for n in PREFIXES)]) >> np.uint64(64 - BITS)
    row = np.tile(found.row, 1 + len(PREFIXES))
    if known is not None:
        keep = known[column]
        row, column = row[keep], column[keep]
    return distinct(row, column)


def _margins(model: Model, row: np.ndarray, column: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic function, and each row's sum of term vectors."""
    v = model.factors[column]
    sums = np.stack([np.bincount(row, v[:, k], n) for k in range(v.shape[1])], axis=1)
    squares = np.bincount(row, (v * v).sum(axis=1), n)
    return (model.bias + np.bincount(row, model.weights[column], n)
            + 0.5 * ((sums * sums).sum(axis=1) - squares)), sums


def _sizes(rows: list[np.ndarray], labels: np.ndarray, least: int) -> np.ndarray:
    """How far each term's values may go; 0 for terms of fewer than ``least`` rows.

    That is the log ratio of its shares in the two labels if it is at least e times as
    common in one; other terms may still tell together, the more so the more common they are."""
    counts = [np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == label]), minlength=1 << BITS)
              for label in (0, 1)]
    ratio = np.abs(np.log((counts[1] + 1) / (labels.sum() + 2)) - np.log((counts[0] + 1) / ((1 - labels).sum() + 2)))
    both = counts[0] + counts[1]
    return np.where(both >= least, np.where(ratio >= 1, ratio, np.sqrt(both / len(rows))), 0)


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.1,
        least: int = 3, seed: int = 1) -> Model:
    """Fit by Adagrad on the logistic loss.

    Every term of at least ``least`` rows has a weight and factors.  Its steps grow with
    its size, so that telling terms are learned before rare ones that only happen to fit.
    Without rows of both labels the model gives every text the share of label 1.
    """
    share = (labels.sum() + 1e-3) / (len(labels) + 1)
    model = Model(float(np.log(share / (1 - share))), np.zeros(1 << BITS), np.zeros((1 << BITS, FACTORS)))
    if len(set(labels.tolist())) < 2:
        return model
    rng = np.random.default_rng(seed)
    sizes = _sizes(rows, labels, least)
    seen = sizes != 0
    rows = [r[seen[r]] for r in rows]
    model.factors[seen] = rng.normal(0, START, (int(seen.sum()), FACTORS)) * sizes[seen][:, None]
    past_w, past_v = np.full(1 << BITS, 1e-2), np.full((1 << BITS, FACTORS), 1e-2)
    bias = model.bias
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for first in range(0, len(order), 64):
            batch = order[first:first + 64]
            column = np.concatenate([rows[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            margin, sums = _margins(model._replace(bias=bias), row, column, len(batch))
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]
            bias -= rate * error.mean()
            used = np.flatnonzero(np.bincount(column, minlength=1 << BITS))
            errors = np.bincount(column, error[row], 1 << BITS)[used]
            size = sizes[used]
            step = size * errors + 1e-3 * model.weights[used] / size
            past_w[used] += step * step
            model.weights[used] -= rate * size * step / np.sqrt(past_w[used])
            own = model.factors[used]
            slope = np.stack([np.bincount(column, (error * sums[:, k])[row], 1 << BITS)[used]
                              for k in range(FACTORS)], axis=1) - own * errors[:, None]
            step = size[:, None] * slope + 1e-2 * own / size[:, None]
            past_v[used] += step * step
            model.factors[used] -= rate * size[:, None] * step / np.sqrt(past_v[used])
    return model._replace(bias=float(bias))


def train(examples: DataFrame, docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on ``docs`` (doc_id, text) that ``examples`` (doc_id, label 0 or 1) label.

    At most ``sample`` examples are used, those with the least hash of their id,
    so the same rows give the same model.  Null ids, labels and texts are no examples.
    """
    ship_package(docs.sparkSession)
    chosen = (examples.where("doc_id is not null and label is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(2)):
                n = texts.last - texts.first
                row, column = terms(texts)
                ends = np.searchsorted(row, np.arange(n + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, n), batch.column(1).slice(texts.first, n),
                     pa.array([column[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])],
                              pa.binary())], names=["doc_id", "label", "terms"])

    # The sample has a fixed bound, so it is sent to the documents, not they to it.
    labelled = (docs.select("doc_id", "text").where("text is not null")
                .join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("label").cast("int"), "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    got = sorted(labelled.mapInArrow(read, f"doc_id {kind}, label int, terms binary").collect())
    return fit([np.frombuffer(r.terms, np.int32) for r in got], np.array([r.label for r in got], float))


def score(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row and its score; a null text scores like an empty one."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def scores(column: pa.Array) -> list[pa.Array]:
        model, out = shared.value, []
        for texts in slices(column):
            margin, _ = _margins(model, *terms(texts, model.factors.any(axis=1)), texts.last - texts.first)
            out.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return [pa.array(np.concatenate(out))]

    return annotate(docs, keep, [StructField("score", DoubleType())], scores)
