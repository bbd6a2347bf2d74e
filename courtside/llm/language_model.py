"""Stupid-backoff scores of documents against the n-gram counts of their corpus.

Documents are dealt into slices of a few megabytes.  A slice counts its distinct
words and word pairs and sends them, cut by hash, to the corpus's count tables;
each table adds up what all slices counted and answers every slice with the
totals of its n-grams.  An n-gram travels once a slice, so one that is very common
makes no table larger than the others.  A word after another scores their pair's
count divided by the first word's, if the pair occurs outside the document;
otherwise a fixed part of the word's own share of the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import mix, slices, words
from courtside.session import ship_package

BACKOFF = 0.4
#: Characters of the documents in one slice, on average.
SLICE_CHARS = 4_000_000


class Grams(NamedTuple):
    """A slice's distinct word pairs by document, and its n-grams' sorted keys and counts.

    ``pair``, ``before`` and ``word`` are places in ``keys``."""
    doc: np.ndarray
    own: np.ndarray
    pair: np.ndarray
    before: np.ndarray
    word: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def grams(group: pa.Table) -> tuple[pa.Array, Grams]:
    """The ids and n-grams of documents (slice, doc_id, text); the first word of a text
    follows word 0, which counts as often as all words together."""
    ids = group.column("doc_id").combine_chunks().dictionary_encode()
    column = group.column("text").combine_chunks()
    found = words(next(slices(column, 1 << 62)))
    before = np.zeros(len(found.row), np.uint64)
    same = np.flatnonzero(found.row[1:] == found.row[:-1]) + 1
    before[same] = found.hashes[same - 1]
    doc = ids.indices.to_numpy()[found.row]
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + found.hashes)
    order = np.lexsort((pair, doc))
    new = np.flatnonzero(np.r_[True, (np.diff(pair[order]) != 0) | (np.diff(doc[order]) != 0)][:len(order)])
    first, own = order[new], np.diff(np.r_[new, len(order)])
    single = [mix(x[first] ^ np.uint64(0xA5A5A5A5A5A5A5A5)) for x in (before, found.hashes)]
    keys, place = np.unique(np.concatenate([pair[first], *single]), return_inverse=True)
    pair, before, word = np.split(place, 3)
    counts = np.bincount(pair, own, len(keys)) + np.bincount(word, own, len(keys))
    counts[np.searchsorted(keys, mix(np.array([0xA5A5A5A5A5A5A5A5], np.uint64)))[:len(keys)]] = own.sum()
    return ids.dictionary, Grams(doc[first], own, pair, before, word, keys, counts.astype(np.int64))


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers by byte: all lowest bytes first, so that small ones compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def backoff_scores(docs: DataFrame) -> DataFrame:
    """One row for each document (doc_id, text) with words: doc_id, n_words, log_score, perplexity.

    Words have A-Z lower-cased.  ``log_score`` sums natural logarithms over all
    words.  Documents without words and rows without an id are left out; rows that
    share an id are one document."""
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_slices = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_CHARS + 1
    bits = n_slices.bit_length()
    sliced = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(n_slices)).alias("slice"), "doc_id", "text")

    def count(group: pa.Table) -> pa.Table:
        _, found = grams(group)
        table = (found.keys >> np.uint64(64 - bits)).astype(np.int64)
        edges = np.flatnonzero(np.r_[True, np.diff(table) != 0, True])
        spans = list(zip(edges, edges[1:]))
        return pa.table({"slice": pa.array([group.column("slice")[0].as_py()] * len(spans), pa.int64()),
                         "part": table[edges[:-1]],
                         "keys": pa.array([found.keys[a:b].tobytes() for a, b in spans], pa.binary()),
                         "counts": pa.array([packed(found.counts[a:b]) for a, b in spans], pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in group.column("keys").to_pylist()]
        counts = np.concatenate([unpacked(c) for c in group.column("counts").to_pylist()])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts, len(distinct)).astype(np.int64)[place]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"slice": group.column("slice"), "part": group.column("part"),
                         "totals": pa.array([packed(t) for t in np.split(totals, ends)], pa.binary())})

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        ids, found = grams(group)
        total = np.concatenate([unpacked(t) for t in answers.sort_by("part").column("totals").to_pylist()])
        everything = total[found.before].max()
        log = np.log(total)
        others = total[found.pair] - found.own
        value = np.where(others > 0, np.log(np.maximum(others, 1)) - log[found.before],
                         log[found.word] + np.log(BACKOFF / everything))
        n_words = np.bincount(found.doc, found.own, len(ids))
        log_score = np.bincount(found.doc, found.own * value, len(ids))
        return pa.table({"doc_id": ids, "n_words": n_words.astype(np.int64), "log_score": log_score,
                         "perplexity": np.exp(-log_score / n_words)})

    counted = sliced.groupBy("slice").applyInArrow(count, "slice long, part long, keys binary, counts binary")
    totals = counted.groupBy("part").applyInArrow(add, "slice long, part long, totals binary")
    return sliced.groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(
        score, f"doc_id {kind}, n_words long, log_score double, perplexity double")
