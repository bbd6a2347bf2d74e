"""Near-duplicate embeddings of one label by counting collisions of projections.

Unit vectors are projected on many random directions.  Similar vectors lie close
to each other on almost all of them, so a pair whose projections fall into each
other's windows often enough is a candidate, and its exact cosine decides.  To
bring such vectors together on a cluster, each table cuts a few of the
projections into cells; the vectors of one cell are sorted along a projection and
search only their windows there.  Large cells are dealt out in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import mix
from courtside.operators.components import connected_components
from courtside.session import checkpoint_root, scratch_path, ship_package

#: Tables, projections that a table cuts into cells, and the cells' width.
TABLES, CUTS, WIDTH = 14, 8, 1.5
#: Rows of a cell in one block, and rows that one task takes at a time.
BLOCK, TASK_ROWS = 1000, 20_000


def directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for vectors of ``size`` components, and the cells' offsets."""
    rng = np.random.default_rng(size)
    return rng.normal(size=(size, TABLES * CUTS)), rng.uniform(0, WIDTH, TABLES * CUTS)


def cells(projected: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One cell number a table for each row of projections."""
    cut = np.floor((projected + offsets) / WIDTH).astype(np.int64).view(np.uint64).reshape(-1, TABLES, CUTS)
    key = np.repeat(np.arange(1, TABLES + 1, dtype=np.uint64)[None], len(cut), axis=0)
    for k in range(CUTS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, k])
    return key


def window(cosine: float) -> tuple[float, int]:
    """The windows' half width and the least collisions of a pair at ``cosine``.

    Two standard deviations of a projection's difference make the window; the
    count lies six below the expected one, so practically no pair is missed."""
    n, hit = TABLES * CUTS, 0.9545
    return 2 * (2 - 2 * cosine) ** 0.5, int(n * hit - 6 * (n * hit * (1 - hit)) ** 0.5)


def cell_links(units: np.ndarray, projected: np.ndarray, sides: np.ndarray, cosine: float) -> np.ndarray:
    """Pairs of rows (2, n) with at least ``cosine``; if both sides occur, only across them."""
    half, least = window(cosine)
    order = np.argsort(projected[:, 0])
    line = projected[order, 0]
    count = np.searchsorted(line, line + half, "right") - np.arange(len(line)) - 1
    found, both = [np.zeros((2, 0), int)], sides.any() and not sides.all()
    for rows in np.array_split(np.arange(len(line)), count.sum() // 50_000 + 1):
        a = np.repeat(rows, count[rows])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count[rows]) - count[rows], count[rows])
        a, b = order[a], order[b]
        if both:
            a, b = a[sides[a] != sides[b]], b[sides[a] != sides[b]]
        near = (np.abs(projected[a] - projected[b]) <= half).sum(axis=1) >= least
        a, b = a[near], b[near]
        found.append(np.stack([a, b])[:, (units[a] * units[b]).sum(axis=1) >= cosine])
    return np.concatenate(found, axis=1)


def groups(n: int, links: np.ndarray) -> np.ndarray:
    """The least row that each of ``n`` rows reaches over links."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, links[0], root[links[1]])
        np.minimum.at(least, links[1], root[links[0]])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def linked_embeddings(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row a vector (vec_id, label, embedding): vec_id, n_links, component_id, kept.

    Vectors are compared only when their labels are equal and not null.  Those that
    are null, zero, of another length than most or hold null or non-finite
    components are linked with nothing.  Of rows that share an id the least counts;
    rows without an id are left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    path = scratch_path(spark, "vectors")
    (vectors.where("vec_id is not null").groupBy("vec_id")
     .agg(F.min(F.struct("label", F.col("embedding").cast("array<double>").alias("embedding"))).alias("v"))
     .select("vec_id", "v.*").write.parquet(path))
    rows = spark.read.parquet(path)
    fit = rows.where("label is not null and embedding is not null and size(embedding) > 0 and forall(embedding, "
                     "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                     " and exists(embedding, x -> x != 0)")
    kind = rows.schema["vec_id"].dataType.simpleString()

    def unit(column: pa.Array, size: int) -> np.ndarray:
        x = column.values.to_numpy()[column.offsets[0].as_py():column.offsets[-1].as_py()].reshape(-1, size)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def by_size(batch: pa.RecordBatch, k: int) -> Iterator[tuple[int, pa.RecordBatch]]:
        sizes = np.diff(batch.column(k).offsets.to_numpy())
        for size in np.unique(sizes):
            yield int(size), batch.filter(pa.array(sizes == size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for size, batch in by_size(whole, 2):
                ways, offsets = directions(size)
                found = cells(unit(batch.column(2), size) @ ways, offsets)
                label = batch.column(1).to_numpy().astype(np.int64).view(np.uint64)
                found = mix(found + mix(label + np.uint64(size << 32))[:, None])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.tile(np.arange(TABLES, dtype=np.int32), len(batch))),
                    pa.array(found.ravel().view(np.int64)),
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), TABLES)))],
                    names=["table", "cell", "vec_id"])

    dealt = fit.select("vec_id", F.col("label").cast("long"), "embedding").mapInArrow(
        deal, f"table int, cell long, vec_id {kind}")
    crowded = dealt.groupBy("table", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "table", "cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("blocks")).cast("int")
    members = (dealt.join(crowded, ["table", "cell"]).withColumn("own", own)
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .select("table", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       "own", "vec_id").checkpoint())
    tasks = members.count() // TASK_ROWS + 1

    def link(group: pa.Table) -> pa.Table:
        out: list[pa.Table] = []
        whole = group.sort_by([(c, "ascending") for c in ("table", "cell", "i", "j")]).combine_chunks()
        keys = np.stack([whole.column(c).to_numpy() for c in ("table", "cell", "i", "j")])
        edges = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
        embeddings = whole.column("embedding").combine_chunks()
        for first, last in zip(edges, edges[1:]):
            table, _, i, j = keys[:, first]
            column = embeddings.slice(first, last - first)
            size = len(column[0])
            ways, offsets = directions(size)
            units = unit(column, size)
            projected = units @ ways
            links = cell_links(units, projected, whole.column("own").to_numpy()[first:last] != i, cosine)
            if not links.size:
                continue
            # A pair that meets in several tables counts in the first of them.
            where, new = cells(projected, offsets), np.zeros(links.shape[1], bool)
            for k in range(0, len(new), 100_000):
                a, b = links[:, k:k + 100_000]
                new[k:k + 100_000] = np.argmax(where[a] == where[b], axis=1) == table
            n = np.bincount(links[:, new].ravel(), minlength=last - first)
            ids, some = whole.column("vec_id").slice(first, last - first), np.unique(links)
            out.append(pa.table({"vec_id": ids.take(some), "n": n[some],
                                 "root": ids.take(groups(last - first, links)[some])}))
        empty = pa.table({"vec_id": whole.column("vec_id").slice(0, 0), "n": pa.array([], pa.int64()),
                          "root": whole.column("vec_id").slice(0, 0)})
        return pa.concat_tables([empty, *out])

    task = F.pmod(F.xxhash64("table", "cell", "i", "j"), F.lit(tasks)).alias("task")
    links = (members.join(fit.select("vec_id", "embedding"), "vec_id")
             .select(task, "table", "cell", "i", "j", "own", "vec_id", "embedding")
             .groupBy("task").applyInArrow(link, f"vec_id {kind}, n long, root {kind}").checkpoint())
    parts = connected_components(links, "vec_id", "root").withColumnRenamed("node", "vec_id")
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(parts, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
