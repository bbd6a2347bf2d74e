"""Words of many whole texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes that a table marks; its 64-bit hash comes from running
sums of a polynomial, so no Python string is made for it.  Tasks walk an Arrow
batch in slices of whole texts, which bounds their memory by the slice or, if
that is larger, by the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from courtside.session import bound_batches

SLICE_BYTES = 1 << 19

#: Bytes that part words: space and the control characters tab to carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SPACED = np.ones(256, bool)
SPACED[list(SPACES)] = False
#: Bytes of letters and digits; every byte of a non-ASCII character counts as one.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _LOWER[97:123]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 16 * SLICE_BYTES:
            _POWERS[int(base)] = have
    return have[:n]


class Texts(NamedTuple):
    """A slice of rows ``first`` to ``last``: their bytes and where each text starts."""
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of whole texts; a null is an empty text."""
    if len(column) == 0:
        return
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """One entry a word, in order: its text's row in the slice, place and hash."""
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def prefix(self, n: int) -> np.ndarray:
        """Hashes of the words' first ``n`` bytes."""
        end = np.minimum(self.start + n, self.end)
        return mix((self.sums[end] - self.sums[self.start])
                   * _powers(_INVERSE, len(self.sums))[self.start])


def words(texts: Texts, marks: np.ndarray = SPACED, lower: bool = True) -> Words:
    """All words of a slice; ``lower`` hashes A-Z as a-z."""
    n = len(texts.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = marks[texts.data]
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER if lower else _EXACT)[texts.data] * _powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(_INVERSE, n + 1)[start])
    row = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(row, start, end, hashes, sums)


def shingles(found: Words, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words as (row, hash), sorted by row.

    A text of fewer words has one shingle, the whole sequence; a text without
    words has none.
    """
    count = np.bincount(found.row, minlength=n_texts)
    first = np.cumsum(count) - count
    n_shingles = np.where(count == 0, 0, np.maximum(count - width + 1, 1))
    row = np.repeat(np.arange(n_texts), n_shingles)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + first[row]
    stop = first[row] + count[row]
    value = np.zeros(len(row), np.uint64)
    for step in range(width):
        here = at + step < stop
        value[here] = mix(value[here] * _BASE + found.hashes[at[here] + step] + np.uint64(1))
    return distinct(row, value)


def distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs, sorted by row and value."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def annotate(docs: DataFrame, keep: list[str], added: list[StructField],
             make: Callable[[pa.Array], list[pa.Array]], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row and the ``added`` ones that ``make`` returns for its texts.

    An added column replaces one of its name.  ``make`` gets the texts of some
    rows, about a slice of them at a time, nulls included.
    """
    bound_batches(docs.sparkSession)
    names = {f.name for f in added}
    keep = [c for c in keep if c not in names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0), 8 * SLICE_BYTES):
                rows = batch.slice(texts.first, texts.last - texts.first)
                yield pa.RecordBatch.from_arrays(rows.columns[1:] + make(rows.column(0)),
                                                 names=[*keep, *(f.name for f in added)])

    source = docs.select(docs[text].alias("_text"), *[docs[c] for c in keep])
    return source.mapInArrow(read, StructType([docs.schema[c] for c in keep] + added))
