"""Fill-in-the-middle documents: prefix, middle and suffix in a new order.

A model learns to fill gaps from texts whose middle comes last, after markers.
The cuts lie between units (lines or characters), at random places that depend
on the document's id alone, so a rerun gives the same output.

Units are found without a loop over bytes.  The UTF-8 bytes of many texts are
read as 64-bit words; arithmetic on a whole word sets one bit in each byte that
ends a unit, a bit count gives the units a word ends, and a search in their
running totals finds the word of any unit's end.  Its byte follows from the
running totals inside that one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.text import SLICE_BYTES, slices
from courtside.session import ship_package

MARKERS = ("<P>", "<S>", "<M>")
_ONES = np.uint64(0x0101010101010101)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)

ADDED = T.StructType([T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                      T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                      T.StructField("output", T.StringType())])


def _line_ends(word: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    word = word ^ (_ONES * np.uint64(0x0A))
    return ~(((word & _LOW) + _LOW) | word | _LOW)


def _character_starts(word: np.ndarray) -> np.ndarray:
    """The high bit of every byte that begins a character (is not 10xxxxxx)."""
    return (~word | (word << np.uint64(1))) & _HIGH


class Marks:
    """Marked bytes of a buffer, one high bit each, with counts and positions."""

    def __init__(self, words: np.ndarray, mark):
        self.marked = mark(words)
        self.before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.marked), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Marked bytes before each byte position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        here = np.append(self.marked, np.uint64(0))[word] & below
        return self.before[word] + np.bitwise_count(here)

    def select(self, nth: np.ndarray) -> np.ndarray:
        """Position of the nth marked byte, counted from 1."""
        word = np.searchsorted(self.before, nth, "left") - 1
        # Byte i of the product holds the marks in bytes 0 to i.
        totals = ((self.marked[word] >> np.uint64(7)) * _ONES).astype("<u8").view(np.uint8).reshape(-1, 8)
        return word * 8 + np.argmax(totals >= (nth - self.before[word])[:, None], axis=1)


def unit_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str):
    """Units of each text, and the bytes and characters before its two cuts.

    ``draws`` (texts, 2) are random numbers; a cut leaves draw % (n + 1) units before it."""
    padded = np.zeros(-(-len(data) // 8) * 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    characters = Marks(words, _character_starts)
    start, end = offsets[:-1], offsets[1:]
    if unit == "character":
        marks, n = characters, characters.rank(end) - characters.rank(start)
    else:
        marks = Marks(words, _line_ends)
        open_end = (end > start) & (np.append(data, np.uint8(0))[end - 1] != 10)
        n = marks.rank(end) - marks.rank(start) + open_end
    units = np.sort(draws % (n + 1)[:, None], axis=1)
    cuts = np.where(units == 0, start[:, None], end[:, None])
    text, side = np.nonzero((units > 0) & (units < n[:, None]))
    if len(text):
        # A line ends with its mark; a character with the byte before the next one's mark.
        shift = 1 if unit == "character" else 0
        cuts[text, side] = marks.select(marks.rank(start[text]) + units[text, side] + shift) + 1 - shift
    chars = characters.rank(cuts.ravel()).reshape(-1, 2) - characters.rank(start)[:, None]
    return n, cuts, chars


def fill_in_middle(docs: DataFrame, keep: list[str] | None = None, unit: str = "line", rate: int = 100,
                   suffix_first: int = 50, seed: int = 7, markers: tuple[str, str, str] = MARKERS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``keep`` (default: the id) of every document, and

    * ``n``: its units, lines with their line feeds or characters;
    * ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``;
    * ``prefix_chars`` and ``middle_chars``: lengths in code points, null if plain;
    * ``output``: the text in that form.

    ``rate`` percent of the documents are transformed, ``suffix_first`` percent
    of these as ``spm``.  Null texts count as empty; empty texts and texts that
    hold a marker stay plain, and so do documents without an id, as nothing
    draws their cuts.  Rows that share an id share their draws.  A new column
    replaces a kept one of its name.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit: {unit}")
    ship_package(docs.sparkSession)
    keep = [c for c in keep or [doc_id] if c not in ADDED.names]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), docs[doc_id].cast("string")), 256)
    draws = F.transform(F.array(*[F.lit(8 * i + 1) for i in range(4)]),
                        lambda at: F.conv(F.substring(digest, at, F.lit(8)), 16, 10).cast("long"))
    first, second, third = (m.encode() for m in markers)

    def arranged(body: bytes, cuts: np.ndarray, draw: np.ndarray) -> tuple[str, bytes]:
        if not body or draw[2] % 100 >= rate or any(m in body for m in (first, second, third)):
            return "plain", body
        prefix, middle, suffix = body[:cuts[0]], body[cuts[0]:cuts[1]], body[cuts[1]:]
        if draw[3] % 100 < suffix_first:
            return "spm", b"".join((second, suffix, first, prefix, third, middle))
        return "psm", b"".join((first, prefix, second, suffix, third, middle))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), 8 * SLICE_BYTES):
                rows = batch.slice(part.first, part.last - part.first)
                known = rows.column(1).is_valid().to_numpy(zero_copy_only=False)
                draw = np.zeros((len(rows), 4), np.int64)
                draw[known] = rows.column(1).flatten().to_numpy().reshape(-1, 4)
                n, cuts, chars = unit_cuts(part.data, part.offsets, draw[:, :2], unit)
                data = part.data.tobytes()
                made = [arranged(data[a:b], cut - a, d) if k else ("plain", data[a:b]) for a, b, cut, d, k in
                        zip(part.offsets[:-1], part.offsets[1:], cuts, draw, known)]
                form, output = zip(*made)
                plain = np.array([f == "plain" for f in form])
                yield pa.RecordBatch.from_arrays(rows.columns[2:] + [
                    pa.array(n), pa.array(form), pa.array(chars[:, 0], mask=plain),
                    pa.array(chars[:, 1] - chars[:, 0], mask=plain),
                    pa.array(output, pa.binary()).cast(pa.string())], names=[*keep, *ADDED.names])

    source = docs.select(docs[text].alias("_text"), F.when(docs[doc_id].isNotNull(), draws).alias("_draws"),
                         *[docs[c] for c in keep])
    return source.mapInArrow(transform, T.StructType([docs.schema[c] for c in keep] + ADDED.fields))


def restored(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS):
    """The original text, as a column over an output and its form."""
    whole, (first, second, third) = F.col(output), markers

    def between(left: str, right: str):
        start = F.locate(left, whole) + len(left)
        return F.substring(whole, start, F.locate(right, whole) - start)

    middle = F.substring(whole, F.locate(third, whole) + len(third), F.length(whole))
    return (F.when(F.col(form) == "psm", F.concat(between(first, second), middle, between(second, third)))
            .when(F.col(form) == "spm", F.concat(between(first, third), middle, between(second, first)))
            .otherwise(whole))
