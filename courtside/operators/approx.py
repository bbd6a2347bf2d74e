"""Sketch-based summaries and reproducible sampling of the player lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.rows import distinct_projection, row_fingerprint
from courtside.functions.scalars import REGULAR_SEASON

def approx_distinct_players(lines: DataFrame) -> DataFrame:
    """Distinct players and games per season and phase, counted exactly."""
    return lines.groupBy("season_code", "phase").agg(
        F.count_distinct("player_id").alias("players"), F.count_distinct("game_id").alias("games"))


QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10000


def approx_points_quantiles(lines: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of points per regular-season line,
    from a quantile sketch with rank error about 1/10000 of the lines."""
    rows = distinct_projection(lines.where((F.col("phase") == REGULAR_SEASON)
                                           & F.col("points").isNotNull()),
                               ["season_code", "points"])
    q = F.percentile_approx("points", QUANTILES, QUANTILE_ACCURACY)
    return (rows.groupBy("season_code")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("season_code", "lines", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of distinct lines, decided by a seeded hash of the
    whole row: the same seed and input give the same rows however the input
    is split or ordered, and each season keeps about ``fraction`` of its rows."""
    rows = lines.distinct()
    fp = row_fingerprint(rows.columns)[0]
    u = F.pmod(F.xxhash64(F.lit(int(seed)), fp), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(u < F.lit(float(fraction)))
