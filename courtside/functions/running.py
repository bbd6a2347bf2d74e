"""Running totals over ordered keys, computed without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1024


def totals_before(df: DataFrame, keys: list[str], order: str, values: list[str],
                  bucket_width: int | None = None) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over rows of the same
    ``keys`` with a strictly smaller ``order`` (one row per order value).

    A distributed prefix sum: rows are cut into buckets of ``bucket_width``
    consecutive order values; bucket totals are summed in order (one small
    row per bucket), and each bucket then adds its own running sum.  No task
    holds more than one bucket of rows, whatever the size of a group.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width or BUCKET_WIDTH))
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier_buckets = (Window.partitionBy(*keys).orderBy("_bucket")
                       .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(earlier_buckets), F.lit(0)).alias(f"_o_{v}")
        for v in values])
    earlier_rows = (Window.partitionBy(*keys, "_bucket").orderBy(order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    return (b.join(offsets, keys + ["_bucket"])
            .select(*df.columns, *[
                (F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)))
                .cast("long").alias(f"{v}_before") for v in values]))
