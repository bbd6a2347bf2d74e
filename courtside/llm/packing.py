"""Documents packed into training sequences by cutting-stock column generation.

Token ids of a document are cut into full sequences and one shorter piece.  The
shorter pieces' lengths, counted in classes of a few tokens, make a cutting-stock
problem: how often to use which pattern of lengths.  Its linear program is solved
over patterns that a knapsack dynamic program prices as they are needed.  Pieces
then take the patterns' places by their rank within their class, which needs only
the counts per task, so neither pieces nor tokens are gathered anywhere.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import bound_batches, scratch_path, ship_package

SEQUENCE = 1024
#: Lengths are counted in classes of so many tokens.
GRAIN = 8
#: Words whose ids a worker remembers at least (at most twice as many), and their greatest length.
REMEMBERED, MEMORABLE = 150_000, 32
#: Words that the tokenizer gets as one text.
JOINED = 200
#: White space with the word after it.  A text's ids are those of these parts in a row,
#: as the vocabulary's own split never joins a character to white space behind it.
PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_IDS: dict[str, tuple[dict[str, bytes], dict[str, bytes]]] = {}


def token_widths(tokenizer) -> np.ndarray:
    """Bytes of text that each id stands for; a byte-level vocabulary writes a byte as one character."""
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, int)
    widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return widths


def ids_of_parts(tokenizer, widths: np.ndarray, parts: list[str]) -> dict[str, bytes]:
    """Each part's ids as little-endian unsigned 32-bit numbers.

    A call and its result cost more than a word's own ids, so parts that start with white
    space and end with a word are joined to texts; the ids' widths tell them apart again."""
    joinable, groups = [], []
    for part in parts:
        if part[0] in " \t\n\r" and not part[-1].isspace():
            joinable.append(part)
        else:
            groups.append([part])
    groups += [joinable[i:i + JOINED] for i in range(0, len(joinable), JOINED)]
    texts = ["".join(group) for group in groups]
    found = {}
    for group, text, got in zip(groups, texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
        ids = np.array(got.ids, "<u4")
        data = ids.tobytes()
        if len(group) == 1:
            found[group[0]] = data
            continue
        sizes = list(map(len, group if text.isascii() else [part.encode() for part in group]))
        stops = (4 * np.searchsorted(np.cumsum(widths[ids]), np.cumsum(sizes)) + 4).tolist()
        found.update(zip(group, [data[i:j] for i, j in zip([0, *stops], stops)]))
    return found


def encode(tokenizer, widths: np.ndarray, texts: list[str], recent: dict[str, bytes],
           older: dict[str, bytes]) -> list[bytes]:
    """Each text's ids as little-endian unsigned 32-bit numbers.

    ``recent`` and ``older`` remember words' ids; words not met again while ``recent`` filled up are forgotten."""
    split = [PART.findall(text) for text in texts]
    missing = set().union(*split).difference(recent)
    recent.update([(part, older[part]) for part in missing if part in older])
    new = [part for part in missing if part not in recent]
    recent.update(ids_of_parts(tokenizer, widths, new))
    out = [b"".join(map(recent.__getitem__, parts)) for parts in split]
    for part in new:
        if len(part) > MEMORABLE:
            del recent[part]
    if len(recent) > REMEMBERED:
        older.clear()
        older.update(recent)
        recent.clear()
    return out


def knapsack(worth: np.ndarray) -> np.ndarray:
    """How many of each size (its index) fill a knapsack of the last size for most worth."""
    full = len(worth) - 1
    best, took = np.zeros(full + 1), np.zeros(full + 1, int)
    for room in range(1, full + 1):
        gain = worth[1:room + 1] + best[room - 1::-1] if room > 1 else worth[1:2] + best[:1]
        k = int(np.argmax(gain))
        if gain[k] > best[room - 1]:
            best[room], took[room] = gain[k], k + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(full + 1, int), full
    while room > 0:
        if took[room]:
            pattern[took[room]] += 1
            room -= took[room]
        else:
            room -= 1
    return pattern


def cutting_stock(demand: np.ndarray, gap: float = 2e-3) -> tuple[np.ndarray, np.ndarray]:
    """(patterns, uses) that take exactly ``demand[size]`` pieces of each size.

    The simplex method stops when the program's value is within ``gap`` of a bound:
    the best pattern's worth, or the sequences that all tokens would fill.  Whole
    uses are kept; the few pieces left are packed largest first.
    """
    full = len(demand) - 1
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return np.zeros((0, full + 1), int), np.zeros(0, int)
    fits = full // sizes
    basis, inverse = np.diag(fits), np.diag(1 / fits)
    # Slightly uneven demands keep the simplex method from going round in circles.
    amount = demand[sizes] * (1 + 1e-7 * np.arange(len(sizes))) / fits
    least = (demand * np.arange(full + 1)).sum() / full
    while amount.sum() > (1 + gap) * least:
        worth = np.zeros(full + 1)
        worth[sizes] = inverse.sum(axis=0)
        pattern = knapsack(np.maximum(worth, 0))[sizes]
        if pattern @ worth[sizes] <= 1 + gap:
            break
        change = inverse @ pattern
        usable = change > 1e-9
        ratio = np.full(len(sizes), np.inf)
        ratio[usable] = amount[usable] / change[usable]
        out = int(np.argmin(ratio))
        step = max(ratio[out], 0)
        amount = np.maximum(amount - step * change, 0)
        amount[out] = step
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
        basis[:, out] = pattern
    uses = np.floor(amount + 1e-6).astype(int)
    patterns = np.zeros((len(sizes), full + 1), int)
    patterns[:, sizes] = basis.T
    rest = demand - uses @ patterns
    while rest.min() < 0:  # rounding of the simplex method
        k = int(np.flatnonzero((patterns[:, np.argmin(rest)] > 0) & (uses > 0))[0])
        uses[k] -= 1
        rest = rest + patterns[k]
    more = []
    while rest.any():
        pattern, room = np.zeros(full + 1, int), full
        for size in np.flatnonzero(rest)[::-1]:
            n = min(int(rest[size]), room // int(size))
            pattern[size] += n
            room -= n * size
        times = int((rest[pattern > 0] // pattern[pattern > 0]).min())
        rest = rest - times * pattern
        more.append((pattern, times))
    patterns = np.concatenate([patterns, np.array([p for p, _ in more], int).reshape(-1, full + 1)])
    uses = np.concatenate([uses, np.array([n for _, n in more], int)])
    return patterns[uses > 0], uses[uses > 0]


def places(patterns: np.ndarray, uses: np.ndarray) -> dict[int, np.ndarray]:
    """For each size, rows (first rank, first sequence, copies in a sequence) by rank."""
    first = np.cumsum(uses) - uses
    out = {}
    for size in np.flatnonzero(patterns.sum(axis=0)):
        used = np.flatnonzero(patterns[:, size])
        taken = patterns[used, size] * uses[used]
        out[int(size)] = np.stack([np.cumsum(taken) - taken, first[used], patterns[used, size]])
    return out


def token_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document's pieces with their class, task (lane) and rank in both."""
    spark = docs.sparkSession
    bound_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; more threads would keep memory of their own in the worker.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary.value)
        widths, remembered = token_widths(tokenizer), _IDS.setdefault(tokenizer_file, ({}, {}))
        lane, ranks = TaskContext.get().partitionId(), np.zeros(SEQUENCE // GRAIN + 1, int)
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                out = []
                for doc, ids in zip(rows.column(0).to_pylist(),
                                    encode(tokenizer, widths, [t or "" for t in rows.column(1).to_pylist()], *remembered)):
                    ids += b"\0\0\0\0"
                    total = len(ids) // 4
                    for start in range(0, total, SEQUENCE):
                        length = min(SEQUENCE, total - start)
                        size = -(-length // GRAIN)
                        out.append((doc, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                    total, size, lane, int(ranks[size])))
                        ranks[size] += 1
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "lane", "rank"]
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.schema.field(0).type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                    names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, size long, lane long, rank long")


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row a piece: where it lies in its document (doc_id, text) and in a sequence.

    A document's ids end with a 0; a null text is an empty one.  Each id lies in
    exactly one piece, repeated rows included; sequences hold at most 1024 ids.
    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "pieces")
    token_pieces(docs, tokenizer_file).write.parquet(path)  # ranks hold only for this very run
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("size", "lane").agg(F.count(F.lit(1)).alias("n"))
    demand = np.zeros(SEQUENCE // GRAIN + 1, int)
    for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():
        demand[row["size"]] = row["n"]
    table = places(*cutting_stock(demand))

    before = Window.partitionBy("size").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("size", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    ranked = pieces.join(shifts, ["size", "lane"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", (F.col("rank") + F.col("shift")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column(5).to_numpy(), batch.column(6).to_numpy()
            sequence = np.zeros(len(batch), int)
            for s in np.unique(size):
                mine, (ranks, firsts, copies) = size == s, table[int(s)]
                k = np.searchsorted(ranks, rank[mine], "right") - 1
                sequence[mine] = firsts[k] + (rank[mine] - ranks[k]) // copies[k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence)],
                                             names=[*batch.schema.names, "sequence_id"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema)
    ahead = Window.partitionBy("sequence_id").orderBy("size", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))
