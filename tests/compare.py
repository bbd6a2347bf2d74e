"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return int(v) if float(v).is_integer() else round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(x) for x in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((0, "") if x is None else (1, str(x)) for x in r))


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> None:
    duck_df = duck_df[list(spark_df.columns)]
    a, b = rows(spark_df), rows(duck_df)
    if a != b:
        only_a = [r for r in a if r not in set(b)][:3]
        only_b = [r for r in b if r not in set(a)][:3]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only Spark: {only_a}; only SQL: {only_b}")
