"""Sketches and samples against exact answers on the same rows."""

from __future__ import annotations

import math
import os

import pytest

from courtside import jobs
from tests.conftest import data_root, duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counts_within_five_percent_and_exact_when_small(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = duck_views(path).execute(
        "SELECT season_code, phase, count(DISTINCT player_id) AS p, count(DISTINCT game_id) AS g "
        "FROM box_score_lines GROUP BY ALL").fetchdf()
    got = {(r.season_code, r.phase): (r.players, r.games)
           for r in jobs.approx_distinct_players(spark, path).collect()}
    assert set(got) == set(zip(exact.season_code, exact.phase))
    for s, ph, p, g in exact.itertuples(index=False):
        for est, true in zip(got[(s, ph)], (p, g)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_within_one_percent_of_the_exact_rank(spark, folder):
    path = os.path.join(data_root(), folder)
    points = duck_views(path).execute(
        "SELECT season_code, points FROM (SELECT DISTINCT * FROM box_score_lines) "
        "WHERE phase = 'REGULARSEASON' AND points IS NOT NULL").fetchdf()
    for r in jobs.approx_points_quantiles(spark, path).collect():
        values = sorted(points[points.season_code == r.season_code].points)
        assert r.lines == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            tol = 0.01 * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_sample_is_reproducible_and_near_one_percent_per_season(spark):
    path = os.path.join(data_root(), "sf0.1")
    first = jobs.sample_lines(spark, path, fraction=0.01, seed=7)
    again = jobs.sample_lines(spark, path, fraction=0.01, seed=7)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    totals = {r.season_code: r["count"] for r in
              spark.read.parquet(os.path.join(path, "box_score_lines.parquet"))
              .distinct().groupBy("season_code").count().collect()}
    kept = {r.season_code: r["count"] for r in first.groupBy("season_code").count().collect()}
    for season, n in totals.items():
        allowed = 4 * math.sqrt(0.01 * 0.99 * n) + 1
        assert abs(kept.get(season, 0) - 0.01 * n) <= allowed
    assert first.distinct().count() == first.count()
