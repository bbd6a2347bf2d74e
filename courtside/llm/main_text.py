"""Main text of web pages: a recurrent network labels every block of a page.

A page is read as the sequence of its text blocks.  Each block becomes one
vector: the sum of learned vectors for the hashed names on its tag path (tags
and the words of classes and ids), the mean of those for its hashed words, and a
few measures such as the share of linked text.  Two LSTMs read the sequence from
both ends, so a block's label depends on all of the page: a short line between
paragraphs is text, the same line between links is a menu.

The network is trained with numpy on made-up pages of many layouts (see
``sample_pages``); other labelled pages can be given instead.  It is a few
megabytes in size, whatever the number of pages it is applied to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtside.llm.page_blocks import Block, page_blocks
from courtside.llm.sample_pages import sample_page
from courtside.llm.text import LETTERS, slices, words
from courtside.session import ship_package

NAMES, WORDS, MEASURES = 8192, 4096, 6
SIZE, HIDDEN = 24, 24
#: Blocks of padded pages that the network reads at a time; one longer page is read by itself.
BATCH_BLOCKS = 1 << 15


class Sequence(NamedTuple):
    """Blocks as numbers: hashed names and words with their ends, and measures."""
    names: np.ndarray
    name_ends: np.ndarray
    words: np.ndarray
    word_ends: np.ndarray
    measures: np.ndarray


@lru_cache(maxsize=8192)
def _hashed(name: str) -> int:
    return zlib.crc32(name.encode()) % NAMES


def sequence(blocks: list[Block]) -> Sequence:
    """The numbers that the network reads of some blocks, of one page or more."""
    names: list[int] = []
    name_ends = [0]
    for block in blocks:
        names += sorted({_hashed(name) for element in block.path for name in element})
        names += [_hashed(f"own {element[0]}") for element in block.path[-1:]]
        name_ends.append(len(names))
    row, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in slices(pa.array([b.text for b in blocks], pa.large_string())):
        found = words(part, LETTERS)
        row.append(found.row + part.first)
        hashes.append((found.hashes % np.uint64(WORDS)).astype(np.int64))
    count = np.bincount(np.concatenate(row), minlength=len(blocks))
    length = np.array([len(b.text) for b in blocks], float)
    ending = np.array([b.text[-1] in ".!?:;…\"'»”" for b in blocks], float)
    linked = np.array([b.linked for b in blocks], float) / np.maximum(length, 1)
    measures = np.stack([np.log1p(count) / 3, linked, ending, count <= 3, count >= 12, np.ones(len(blocks))], axis=1)
    return Sequence(np.array(names, np.int64), np.array(name_ends), np.concatenate(hashes),
                    np.concatenate([[0], np.cumsum(count)]), measures.astype(np.float32).reshape(-1, MEASURES))


def _sums(table: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the table's rows between each two ends."""
    out = np.zeros((len(ends) - 1, table.shape[1]), np.float32)
    for first in range(0, len(out), 4096):
        part = ends[first:first + 4097]
        filled = np.flatnonzero(part[1:] > part[:-1])
        if len(filled):
            rows = table[at[part[0]:part[-1]]]
            out[first + filled] = np.add.reduceat(rows, part[filled] - part[0], axis=0)
    return out


def _gathered(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Rows summed by the place they belong to; the reverse of a look-up."""
    return np.stack([np.bincount(at, column, n) for column in rows.T], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Labeller:
    """Two LSTMs over a page's blocks; their states and the block itself give its score."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape: int, scale: float) -> np.ndarray:
            return (rng.normal(size=shape) * scale).astype(np.float32)

        self.weights = {"names": start(NAMES, SIZE, scale=0.05), "words": np.zeros((WORDS, SIZE), np.float32),
                        "measures": start(MEASURES, SIZE, scale=0.2), "bias": np.zeros(1, np.float32), "direct": np.zeros(SIZE, np.float32)}
        for way in ("forth", "back"):
            self.weights[f"{way}_in"] = start(SIZE, 4 * HIDDEN, scale=SIZE ** -0.5)
            self.weights[f"{way}_state"] = start(HIDDEN, 4 * HIDDEN, scale=HIDDEN ** -0.5)
            self.weights[f"{way}_bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)
            self.weights[f"{way}_out"] = start(HIDDEN, scale=HIDDEN ** -0.5)

    def vectors(self, blocks: Sequence) -> np.ndarray:
        count = np.maximum(np.diff(blocks.word_ends), 1)[:, None].astype(np.float32)
        return (_sums(self.weights["names"], blocks.names, blocks.name_ends)
                + _sums(self.weights["words"], blocks.words, blocks.word_ends) / count
                + blocks.measures @ self.weights["measures"])

    def _steps(self, way: str, inputs: np.ndarray, kept: list | None) -> np.ndarray:
        """Each step's part of the score (time, pages); ``kept`` collects what learning needs."""
        w = self.weights
        state = memory = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        score = np.empty(inputs.shape[:2], np.float32)
        for t, x in enumerate(inputs):
            gates = x @ w[f"{way}_in"] + state @ w[f"{way}_state"] + w[f"{way}_bias"]
            taken, held, shown = (_sigmoid(gates[:, i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, last = memory, state
            memory = held * before + taken * new
            seen = np.tanh(memory)
            state = shown * seen
            score[t] = state @ w[f"{way}_out"]
            if kept is not None:
                kept.append((x, last, before, taken, held, shown, new, seen, state))
        return score

    def _learn(self, way: str, kept: list, slope: np.ndarray, slopes: dict) -> np.ndarray:
        """Slopes of one direction's weights, added to ``slopes``, and of its inputs."""
        w = self.weights
        inputs = np.zeros((*slope.shape, SIZE), np.float32)
        of_state = of_memory = np.zeros((slope.shape[1], HIDDEN), np.float32)
        for t in range(len(kept) - 1, -1, -1):
            x, last, before, taken, held, shown, new, seen, state = kept[t]
            slopes[f"{way}_out"] += slope[t] @ state
            of_state = of_state + slope[t][:, None] * w[f"{way}_out"]
            of_memory = of_memory + of_state * shown * (1 - seen * seen)
            gates = np.concatenate([of_memory * new * taken * (1 - taken), of_memory * before * held * (1 - held),
                                    of_state * seen * shown * (1 - shown), of_memory * taken * (1 - new * new)], axis=1)
            slopes[f"{way}_in"] += x.T @ gates
            slopes[f"{way}_state"] += last.T @ gates
            slopes[f"{way}_bias"] += gates.sum(axis=0)
            inputs[t] = gates @ w[f"{way}_in"].T
            of_state, of_memory = gates @ w[f"{way}_state"].T, of_memory * held
        return inputs

    @staticmethod
    def _layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every block of pages with so many blocks: its page, its place and its place from the end."""
        page = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return page, place, counts[page] - 1 - place

    def scores(self, vectors: np.ndarray, counts: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Each block's score; above 0 it is likelier main text than not."""
        page, place, from_end = self._layout(counts)
        out = vectors @ self.weights["direct"] + self.weights["bias"][0]
        for way, at in (("forth", place), ("back", from_end)):
            padded = np.zeros((counts.max(initial=0), len(counts), SIZE), np.float32)
            padded[at, page] = vectors
            steps = None if kept is None else kept.setdefault(way, [])
            out += self._steps(way, padded, steps)[at, page]
        return out

    def slopes(self, blocks: Sequence, counts: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean loss over some pages, and its slope for every weight."""
        kept: dict = {}
        vectors = self.vectors(blocks)
        score = self.scores(vectors, counts, kept)
        loss = float(np.mean(np.logaddexp(0, np.where(labels > 0, -score, score))))
        error = ((_sigmoid(score) - labels) / len(labels)).astype(np.float32)
        slopes = {name: np.zeros_like(w) for name, w in self.weights.items()}
        slopes["bias"][0], slopes["direct"] = error.sum(), error @ vectors
        page, place, from_end = self._layout(counts)
        inputs = error[:, None] * self.weights["direct"]
        for way, at in (("forth", place), ("back", from_end)):
            padded = np.zeros((counts.max(), len(counts)), np.float32)
            padded[at, page] = error
            inputs += self._learn(way, kept[way], padded, slopes)[at, page]
        slopes["measures"] = blocks.measures.T @ inputs
        names, found = np.diff(blocks.name_ends), np.diff(blocks.word_ends)
        slopes["names"] = _gathered(blocks.names, np.repeat(inputs, names, axis=0), NAMES)
        slopes["words"] = _gathered(blocks.words, np.repeat(inputs / np.maximum(found, 1)[:, None], found, axis=0), WORDS)
        return loss, slopes


def train(pages: list[tuple[list[Block], list[int]]] | None = None, n_samples: int = 2000, rounds: int = 6,
          batch: int = 24, rate: float = 0.01, seed: int = 0) -> Labeller:
    """A labeller fitted to ``pages`` (blocks and their labels), by default to
    ``n_samples`` made-up ones, which bounds its size and time.  The same input
    gives the same labeller."""
    pages = pages if pages is not None else [sample_page(seed * n_samples + i) for i in range(n_samples)]
    pages = sorted((p for p in pages if p[0]), key=lambda p: len(p[0]))
    groups = []
    for first in range(0, len(pages), batch):
        part = pages[first:first + batch]
        blocks = sequence([b for blocks, _ in part for b in blocks])
        # Every page is also learned without its words, so that unknown words decide little.
        silent = blocks._replace(words=blocks.words[:0], word_ends=np.zeros_like(blocks.word_ends))
        counts, labels = np.array([len(b) for b, _ in part]), np.array([x for _, marks in part for x in marks], np.float32)
        groups += [(blocks, counts, labels), (silent, counts, labels)]
    labeller, rng = Labeller(seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(w) for k, w in labeller.weights.items()}
    spread = {k: np.zeros_like(w) for k, w in labeller.weights.items()}
    step, steps = 0, rounds * len(groups)
    for _ in range(rounds):
        for at in rng.permutation(len(groups)):
            step += 1
            _, slopes = labeller.slopes(*groups[at])
            for name, slope in slopes.items():
                slope = np.clip(slope, -1, 1)
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.01 * (slope * slope - spread[name])
                move = (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-6)
                labeller.weights[name] -= rate * (1 - step / (steps + 1)) * move
    return labeller


def labelled(pages: list[list[Block]], labeller: Labeller) -> list[np.ndarray]:
    """For every page, which of its blocks are main text."""
    counts = np.array([len(p) for p in pages], np.int64)
    order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0):]
    out = [np.zeros(0, bool)] * len(pages)
    while len(order):
        # The longest pages first; a batch holds pages of about the same length.
        n = max(1, BATCH_BLOCKS // int(counts[order[-1]]))
        part, order = order[-n:], order[:-n]
        score = labeller.scores(labeller.vectors(sequence([b for p in part for b in pages[p]])), counts[part])
        for p, marks in zip(part, np.split(score > 0, np.cumsum(counts[part])[:-1])):
            out[p] = marks
    return out


def main_texts(pages: list[str | None], labeller: Labeller) -> list[str]:
    """Each page's main text, its blocks joined by empty lines."""
    blocks = [page_blocks(p) for p in pages]
    return ["\n\n".join(b.text for b, main in zip(page, marks) if main)
            for page, marks in zip(blocks, labelled(blocks, labeller))]


def extracted(pages: DataFrame, keep: list[str] | None = None, labeller: Labeller | None = None,
              html: str = "html") -> DataFrame:
    """Columns ``keep`` (default: all but the markup) of every page and its main
    ``text``, which replaces a kept column of that name.

    A page that is null, empty or without main text gets an empty text.
    """
    ship_package(pages.sparkSession)
    keep = [c for c in (pages.columns if keep is None else keep) if c not in (html, "text")]
    labeller = labeller or train()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                rows = batch.slice(part.first, part.last - part.first)
                texts = pa.array(main_texts(rows.column(0).to_pylist(), labeller), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], texts], names=[*keep, "text"])

    source = pages.select(pages[html].alias("_html"), *[pages[c] for c in keep])
    return source.mapInArrow(read, T.StructType([pages.schema[c] for c in keep] + [T.StructField("text", T.StringType())]))
