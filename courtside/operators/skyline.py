"""Rows that no other row beats in every measure."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpoint_root, ship_package

#: Rows that a task compares with the unbeaten ones at a time.
BLOCK = 1024


def unbeaten(values: np.ndarray) -> np.ndarray:
    """Positions of the distinct rows (n, measures) that no row is at least as high as
    everywhere and higher somewhere.

    A row can only be beaten by one with a greater sum of ranks, so rows are taken
    in that order and compared with the unbeaten ones found before them."""
    if not len(values):
        return np.zeros(0, np.int64)
    ranks = np.stack([np.unique(column, return_inverse=True)[1] for column in values.T], axis=1)
    _, first = np.unique(ranks, axis=0, return_index=True)
    order = first[np.argsort(-ranks[first].sum(axis=1), kind="stable")]
    best = np.zeros(0, np.int64)
    for at in range(0, len(order), BLOCK):
        block = order[at:at + BLOCK]
        for rivals in (best, block):
            beaten = np.zeros(len(block), bool)
            for k in range(0, len(rivals), BLOCK):
                others = ranks[rivals[k:k + BLOCK]]
                as_high = np.ones((len(others), len(block)), bool)
                for measure in range(ranks.shape[1]):
                    as_high &= others[:, None, measure] >= ranks[None, block, measure]
                same = rivals[k:k + BLOCK, None] == block[None]
                beaten |= (as_high & ~same).any(axis=0)
            block = block[~beaten]
        best = np.concatenate([best, block])
    return best


def skyline(rows: DataFrame, measures: list[str], group: int = 8192) -> DataFrame:
    """The rows of ``rows`` that no other row beats: none is at least as high in all
    ``measures`` and higher in one.  Null is lower than any number; equal rows stay
    or go together.

    Every task first keeps the unbeaten rows of its own partition.  Those left are
    dealt into groups of about ``group`` rows, and each group is compared with every
    other one in a task of its own, so no task holds more than two groups."""
    ship_package(rows.sparkSession)
    checkpoint_root(rows.sparkSession)
    values = rows.select(*[F.coalesce(F.col(m).cast("double"), F.lit(float("-inf"))).alias(m) for m in measures])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, len(measures)))
        for batch in batches:
            best = np.concatenate([best, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            best = best[unbeaten(best)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.T], names=measures)

    def beaten(pair: pa.Table) -> pa.Table:
        """Rows of the first group (marked as own) that one of the second beats."""
        found = np.stack([pair.column(m).to_numpy() for m in measures], axis=1)
        own = pair.column("own").to_numpy(zero_copy_only=False)
        best = {tuple(found[i]) for i in unbeaten(found)}
        lost = pa.array([mine and tuple(row) not in best for mine, row in zip(own, found)], pa.bool_())
        return pair.select(measures).filter(lost)

    best = values.mapInArrow(keep, values.schema).distinct().checkpoint()
    groups = -(-best.count() // group)
    if groups > 1:
        dealt = best.withColumn("mine", F.pmod(F.xxhash64(*measures), F.lit(groups)))
        other = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
        pairs = dealt.select(*measures, F.col("mine").alias("a"), other.alias("b"), F.lit(True).alias("own")).union(
            dealt.select(*measures, other.alias("a"), F.col("mine").alias("b"), F.lit(False).alias("own")))
        best = best.join(pairs.groupBy("a", "b").applyInArrow(beaten, values.schema), measures, "left_anti")
    elif groups:
        best = best.coalesce(1).mapInArrow(keep, values.schema)
    same = [F.coalesce(rows[m].cast("double"), F.lit(float("-inf"))) == best[m] for m in measures]
    return rows.join(best, same, "left_semi")
