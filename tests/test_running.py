"""Running totals and the season cut-off that is built on them."""

from __future__ import annotations

import os
import random

from courtside.functions import running
from courtside.functions.running import totals_before
from courtside.plans.response_log import ResponseLog
from courtside.sources.tables import read_table
from tests.conftest import data_root


def test_bucketed_prefix_sums_match_a_direct_sum(spark):
    rng = random.Random(5)
    rows = [(g, code, rng.randint(0, 3)) for g in ("x", "y") for code in
            rng.sample(range(1, 5000), 300)]
    df = spark.createDataFrame(rows, "grp string, code long, v long")
    got = {(r.grp, r.code): r.v_before
           for r in totals_before(df, ["grp"], "code", ["v"], bucket_width=64).collect()}
    for grp, code, _ in rows:
        expected = sum(v for g, c, v in rows if g == grp and c < code)
        assert got[(grp, code)] == expected


def test_cutoff_equals_a_plain_running_total(spark, monkeypatch):
    monkeypatch.setattr(running, "BUCKET_WIDTH", 8)
    folder = os.path.join(data_root(), "odd")
    log = ResponseLog(read_table(spark, folder, "api_responses"), read_table(spark, folder, "ingest_runs"))
    rows = log.detail.where("game_first_row").select(
        "run_stamp", "season_code", "game_code", "final_four_game", "failures_game",
        "final_four_before", "failures_before", "failure_limit", "kept").collect()
    log.unpersist()
    assert len(rows) == len({r[:3] for r in rows}) > 0
    for r in rows:
        earlier = [x for x in rows if x[:2] == r[:2] and x.game_code < r.game_code]
        final_four, failures = sum(x[3] for x in earlier), sum(x[4] for x in earlier)
        assert (r.final_four_before, r.failures_before) == (final_four, failures)
        assert r.kept == (final_four < 4 and failures <= r.failure_limit)
