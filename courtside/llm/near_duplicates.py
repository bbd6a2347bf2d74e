"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

SuperMinHash gives each shingle of a document a random order of the signature's
slots and lets it bid for them with ever greater values, so that slots are
filled evenly and the walk stops once no later bid can win.  Two signatures
agree in a slot with the probability of the sets' similarity.

1. Documents with equal shingle sets form a class; its smallest id stands for it.
2. Signatures are cut into bands; classes that share a band's values meet in a
   bucket.
3. Every bucket compares a few of its members, the leaders, with all others.
   That joins groups of copies at a cost that grows with their size, not its
   square.  Where a bucket still holds several groups, as documents that share
   a passage do, blocks of its members compare signatures across groups; pairs
   whose signatures agree enough go on, in the task that found them.
4. Every pair is confirmed on its full shingle sets; confirmed links give groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import distinct, mix, shingles, slices, words
from courtside.operators.components import connected_components
from courtside.session import bound_batches, checkpoint_root, scratch_path, ship_package

BANDS, BAND_ROWS = 24, 6
#: Members of a bucket that are compared with all its others.
LEADERS = 8
#: Members of a bucket in one block; a task compares two blocks.
BLOCK = 1000
#: Shingles that a task compares at a time.
TASK_SHINGLES = 1 << 18
#: Slots that blocks compare first; pairs that agree too little there are dropped.
FIRST_SLOTS = 36
_FREE = np.uint64(2**64 - 1)


def super_minhash(row: np.ndarray, items: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures (n, size) of n sets, given as (row, item hash) pairs; size up to 256."""
    best = np.full(n * size, _FREE)
    order = np.tile(np.arange(size, dtype=np.uint8), (len(items), 1))
    live = np.arange(len(items))
    for step in range(size):
        bid = mix(items[live] + np.uint64((step + 1) * 0xD1B54A32D192ED03 % 2**64))
        draw = step + (mix(bid) % np.uint64(size - step)).astype(np.int64)
        slot = order[live, draw]
        order[live, draw] = order[live, step]
        np.minimum.at(best, row[live] * size + slot,
                      (np.uint64(step) << np.uint64(56)) | (bid >> np.uint64(8)))
        # Later bids are greater than this step's: a set whose slots are all taken is done.
        done = best.reshape(n, size).max(axis=1) != _FREE
        live = live[~done[row[live]]]
        if not live.size:
            break
    return best.reshape(n, size)


def signer(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function: (id, text) to set size, set fingerprint and buckets."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                n = texts.last - texts.first
                row, items = shingles(words(texts), n, width)
                count = np.bincount(row, minlength=n)
                marks = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                np.add.at(marks[0], row, mix(items))
                np.add.at(marks[1], row, mix(items ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
                slots = super_minhash(row, items, n, BANDS * BAND_ROWS)
                bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], n, axis=0)
                for k in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + slots[:, k::BAND_ROWS])
                marked = mix(slots).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, n), pa.array(count, pa.int64()),
                    *(pa.array(m.view(np.int64)) for m in marks),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                             bands.ravel().view(np.int64)),
                    pa.array([m.tobytes() for m in marked], pa.binary())],
                    names=["doc", "n_shingles", "set_a", "set_b", "buckets", "marks"])
    return sign


def least_agreement(percent: int, n: int = BANDS * BAND_ROWS) -> float:
    """Slots that two signatures share at least if their sets are similar enough.

    Five standard deviations below the expected number."""
    p = percent / 100
    return n * p - 5 * (n * p * (1 - p)) ** 0.5


def _marks(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in one array, and where every text's begin and end."""
    counts, found = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
    for texts in slices(column):
        row, items = shingles(words(texts), texts.last - texts.first, width)
        counts.append(np.bincount(row, minlength=texts.last - texts.first))
        found.append(items)
    return np.cumsum(np.concatenate(counts)), np.concatenate(found)


def similar(ends: np.ndarray, items: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets of each pair share at least ``percent`` of their shingles."""
    sizes = ends[a + 1] - ends[a] + ends[b + 1] - ends[b]
    out = [np.zeros(0, bool)]
    for first, last in portions(sizes, TASK_SHINGLES):
        pair = np.concatenate([a[first:last], b[first:last]])
        size = ends[pair + 1] - ends[pair]
        place = np.arange(size.sum()) + np.repeat(ends[pair] - np.cumsum(size) + size, size)
        n = len(pair) // 2
        either = np.bincount(distinct(np.repeat(np.arange(2 * n) % n, size), items[place])[0], minlength=n)
        out.append(100 * (size[:n] + size[n:] - either) >= percent * either)
    return np.concatenate(out)


def portions(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to at most ``limit``; a greater row has its own."""
    total, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = int(np.searchsorted(total, total[first] - sizes[first] + limit, "right"))
        yield first, max(last, first + 1)
        first = max(last, first + 1)


def checker(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function over pairs (hi, lo, texts, marks): keeps those similar enough."""
    least = least_agreement(percent)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = sum(pc.fill_null(pc.binary_length(whole.column(k)), 0).to_numpy().astype(np.int64) for k in (2, 3))
            for first, last in portions(sizes, 16 * TASK_SHINGLES):
                batch = whole.slice(first, last - first)
                agree = (_marks(batch.column(4)) == _marks(batch.column(5))).sum(axis=1) >= least
                batch = batch.filter(pa.array(agree))
                pair = np.arange(len(batch))
                ends, items = shingle_sets(pa.concat_arrays([batch.column(2), batch.column(3)]), width)
                yield batch.select([0, 1]).filter(pa.array(similar(ends, items, pair, pair + len(batch), percent)))
    return check


def block_links(width: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """An applyInArrow function: pairs (hi, lo) of different parts that are similar enough.

    Rows (bucket, i, j, own, doc, part, marks, buckets, body) are the members of
    blocks i and j of a bucket; own is the row's block.  A pair that shares several
    buckets is confirmed in the first of them only."""
    least = least_agreement(percent)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        i, j, own = (group.column(k).to_numpy() for k in (1, 2, 3))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        marks = _marks(group.column(6).combine_chunks())
        part = group.column(5).to_numpy()
        agree = np.zeros((len(left), len(right)), np.uint8)
        for slot in marks[:, :FIRST_SLOTS].T:
            agree += slot[left][:, None] == slot[right]
        a, b = np.nonzero((agree >= least_agreement(percent, FIRST_SLOTS))
                          & (part[left][:, None] != part[right]))
        a, b = left[a], right[b]
        near = np.concatenate([np.zeros(0, bool), *(
            (marks[a[k:k + 65536]] == marks[b[k:k + 65536]]).sum(axis=1) >= least
            for k in range(0, len(a), 65536))])
        a, b = a[near], b[near]
        buckets = group.column(7).combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        first = np.concatenate([np.zeros(0, np.int64), *(
            np.argmax(buckets[a[k:k + 65536]] == buckets[b[k:k + 65536]], axis=1)
            for k in range(0, len(a), 65536))])
        here = buckets[a, first] == group.column(0)[0].as_py()
        a, b = a[here], b[here]
        if i[0] == j[0]:
            a, b = a[a < b], b[a < b]
        used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        ends, items = shingle_sets(group.column(8).take(used).combine_chunks(), width)
        good = similar(ends, items, place[:len(a)], place[len(a):], percent)
        doc = group.column(4)
        return pa.table({"hi": doc.take(a[good]), "lo": doc.take(b[good])})
    return compare


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when their sets of distinct shingles of ``width``
    words (A-Z lower-cased) have ``100 * intersection >= percent * union``;
    component_id is the smallest id reachable over links and kept marks it.
    Documents without words, null texts included, are linked with nothing.
    Rows with a null id are left out.  A repeated id gives one row for each of
    its rows; copies of a text under one id are the same document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    bound_batches(spark)
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body")).where("doc is not null")
    kind = docs.schema["doc"].dataType.simpleString()
    path = scratch_path(spark, "signatures")
    docs.mapInArrow(signer(width), f"doc {kind}, n_shingles long, set_a long, set_b long, "
                                   "buckets array<long>, marks binary").write.parquet(path)
    signed = spark.read.parquet(path)

    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc").alias("lead"))
    leads = classes.select(F.col("lead").alias("doc")).distinct()
    placed = (signed.where("n_shingles > 0").join(leads, "doc", "left_semi")
              .select(F.explode("buckets").alias("bucket"), "doc"))
    met = placed.groupBy("bucket").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b")
    open_rows = placed.join(met.select("bucket"), "bucket", "left_semi").distinct().checkpoint()
    path = scratch_path(spark, "contested")
    (docs.join(open_rows.select("doc").distinct(), "doc", "left_semi")
     .join(signed.select("doc", "marks", "buckets"), "doc").dropDuplicates(["doc"]).write.parquet(path))
    bodies = spark.read.parquet(path)

    slot = F.pmod(F.xxhash64("doc"), F.lit(LEADERS))
    leaders = open_rows.groupBy("bucket", slot.alias("slot")).agg(F.min("doc").alias("leader")).drop("slot")
    pairs = (open_rows.join(leaders, "bucket").where("doc != leader")
             .select(F.greatest("doc", "leader").alias("hi"), F.least("doc", "leader").alias("lo")).distinct())
    for end in ("hi", "lo"):
        pairs = pairs.join(bodies.select(F.col("doc").alias(end), F.col("body").alias(f"{end}_body"),
                                         F.col("marks").alias(f"{end}_marks")), end)
    links = (pairs.select("hi", "lo", "hi_body", "lo_body", "hi_marks", "lo_marks")
             .mapInArrow(checker(width, percent), f"hi {kind}, lo {kind}").checkpoint())
    parts = connected_components(links, "hi", "lo")

    rest = (open_rows.join(leaders.withColumnRenamed("leader", "doc"), ["bucket", "doc"], "left_anti")
            .join(parts.withColumnRenamed("node", "doc"), "doc", "left")
            .select("bucket", "doc", F.coalesce("component", "doc").alias("part")))
    # The members of a bucket's largest group need no comparison with each other.
    sizes = rest.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    apart = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("top"), F.sum("n").alias("all"))
             .where("all > top.n").select(
                 "bucket", F.col("top.part").alias("main"), F.ceil(F.col("top.n") / BLOCK).cast("int").alias("mains"),
                 F.ceil((F.col("all") - F.col("top.n")) / BLOCK).cast("int").alias("others")))
    own = F.expr("if(part = main, pmod(xxhash64(doc, 1), mains), mains + pmod(xxhash64(doc, 1), others))").cast("int")
    blocks = (rest.join(apart, "bucket").join(bodies, "doc").withColumn("own", own)
              .withColumn("other", F.explode(F.expr("sequence(if(part = main, mains, 0), mains + others - 1)")))
              .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "own", "doc", "part", "marks", "buckets", "body"))
    links = links.union(blocks.groupBy("bucket", "i", "j")
                        .applyInArrow(block_links(width, percent), f"hi {kind}, lo {kind}").checkpoint())
    parts = connected_components(links, "hi", "lo").withColumnRenamed("node", "lead")
    grouped = (classes.join(parts, "lead", "left")
               .select(*same, F.coalesce("component", "lead").alias("group")))
    return (signed.select("doc", *same).join(grouped, same, "left")
            .select(F.col("doc").alias("doc_id"), "n_shingles",
                    F.coalesce("group", "doc").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
