"""Whole-row identity: exact duplicates and narrow projections of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT = _FP = ("_row_fp_1", "_row_fp_2")


def row_fingerprint(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of a whole row.

    A null mask is hashed in as well, because the hash functions skip nulls
    and would otherwise equate ``(null, 3)`` with ``(3, null)``.
    """
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    cols = [F.col(c) for c in columns]
    return [F.xxhash64(mask, *cols).alias(_FP[0]),
            F.xxhash64(F.lit("courtside"), mask, *cols).alias(_FP[1])]


def distinct_projection(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct whole rows of ``df``, keeping only ``columns``.

    Identical rows count once while rows differing in any column all stay.
    When only a few columns are needed, rows are de-duplicated on a 128-bit
    fingerprint of the whole row, so the shuffle carries the needed columns
    and two hashes instead of every column.
    """
    if set(columns) >= set(df.columns):
        return df.distinct().select(*columns)
    keyed = df.select(*columns, *row_fingerprint(df.columns))
    return keyed.distinct().drop(*_FP)


def null_safe_subtract(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct rows of ``new`` equal (nulls equal nulls) to no row of
    ``existing``; Spark plans it as an anti-join on every column."""
    return new.subtract(existing.select(*new.columns))
