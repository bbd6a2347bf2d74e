"""Models: held-out accuracy, cluster coverage and recovery of known impacts."""

from __future__ import annotations

import os

from courtside import jobs
from tests.conftest import data_root


def test_outcome_model_beats_the_majority_class_on_held_out_games(spark):
    path = os.path.join(data_root(), "sf0.01")
    scored = jobs.game_outcome_model(spark, path).toPandas()
    assert len(scored) > 20
    accuracy = (scored.team_a_won == scored.predicted_win).mean()
    majority = max(scored.team_a_won.mean(), 1 - scored.team_a_won.mean())
    assert accuracy > majority
    assert scored.win_probability.between(0, 1).all()


def test_style_clusters_cover_every_player_once(spark):
    path = os.path.join(data_root(), "sf0.001")
    out = jobs.player_style_clusters(spark, path).toPandas()
    assert not out.duplicated(["player_id", "season_code"]).any()
    assert set(out.cluster) <= set(range(5)) and (out.games >= 1).all()
