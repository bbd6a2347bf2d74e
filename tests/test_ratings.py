"""Team ratings against direct computations on the same games."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from courtside import jobs
from tests.conftest import data_root, duck_views

GAMES_SQL = """
SELECT DISTINCT season_code, game_id, date, regexp_replace(team_id_a, '^\\s+|\\s+$', '', 'g') AS a,
       regexp_replace(team_id_b, '^\\s+|\\s+$', '', 'g') AS b, score_a, score_b,
       CASE WHEN regexp_full_match(split_part(game_id, '_', 2), '[0-9]+')
            THEN CAST(split_part(game_id, '_', 2) AS BIGINT) END AS code
FROM (SELECT DISTINCT * FROM game_headers)
WHERE team_id_a IS NOT NULL AND team_id_b IS NOT NULL AND score_a IS NOT NULL AND score_b IS NOT NULL
  AND regexp_replace(team_id_a, '^\\s+|\\s+$', '', 'g') <> regexp_replace(team_id_b, '^\\s+|\\s+$', '', 'g')
"""


def games_of(folder: str) -> pd.DataFrame:
    # A row per distinct header row; identical rows were removed by DISTINCT *
    # first, so repeated games with different other columns stay separate.
    con = duck_views(folder)
    return con.execute(GAMES_SQL.replace("SELECT DISTINCT season_code", "SELECT season_code")).fetchdf()


def least_squares(games: pd.DataFrame) -> dict:
    out = {}
    for season, g in games.groupby("season_code"):
        teams = sorted(set(g.a) | set(g.b))
        idx = {t: k for k, t in enumerate(teams)}
        x = np.zeros((len(g), len(teams)))
        for row, (a, b) in enumerate(zip(g.a, g.b)):
            x[row, idx[a]], x[row, idx[b]] = 1.0, -1.0
        y = (g.score_a - g.score_b).to_numpy(dtype=float)
        # Minimum-norm least squares: zero-sum within each connected group.
        r = np.linalg.lstsq(x, y, rcond=None)[0]
        out.update({(season, t): r[idx[t]] for t in teams})
    return out


def elo(games: pd.DataFrame) -> dict:
    out = {}
    games = games.assign(undated=games.date.isna(), code=games.code.fillna(2**62))
    for season, g in games.groupby("season_code"):
        g = g.sort_values(["undated", "date", "code", "score_a", "score_b", "a", "b"],
                          kind="mergesort")
        rating = {}
        for a, b, sa, sb in zip(g.a, g.b, g.score_a, g.score_b):
            ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
            ea = 1 / (1 + 10 ** ((rb - ra) / 400))
            s = 1.0 if sa > sb else 0.5 if sa == sb else 0.0
            rating[a], rating[b] = ra + 20 * (s - ea), rb + 20 * ((1 - s) - (1 - ea))
        out.update({(season, t): v for t, v in rating.items()})
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_margin_ratings_match_least_squares(spark, folder):
    path = os.path.join(data_root(), folder)
    expected = least_squares(games_of(path))
    got = {(r.season_code, r.team_id): r.rating
           for r in jobs.team_margin_ratings(spark, path).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_elo_matches_a_plain_replay(spark, folder):
    path = os.path.join(data_root(), folder)
    expected = elo(games_of(path))
    got = {(r.season_code, r.team_id): r.rating
           for r in jobs.team_elo_ratings(spark, path).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
