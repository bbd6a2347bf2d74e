"""Histories, retractions and kept sums of player lines, against plain versions on made-up runs."""

from __future__ import annotations

import os
import random
import uuid

import pytest
from courtside.operators.history import line_history, season_stats_history
from courtside.plans.ingest import ingest, retract_run
from courtside.plans.response_log import ResponseLog
from courtside.sources.store import TableStore
from tests.builders import LogBuilder, boxscore, header, player

RUNS = ["20240101_000000", "20240201_000000", "20240301_000000", "20240401_000000"]


def store(spark, scratch_dir) -> TableStore:
    return TableStore(spark, os.path.join(scratch_dir, uuid.uuid4().hex))


def two_runs(spark):
    """Run A stores games 1 and 2; run B repeats game 1, corrects game 2 and adds game 3."""
    first, second = LogBuilder(RUNS[0]), LogBuilder(RUNS[1])
    first.game(1).game(2)
    second.game(1).game(2, b=boxscore([[player("P1", points=None), player("P2")], [player("P3", "TWO")]])).game(3)
    second.rows = [(r[0] + 100, *r[1:]) for r in second.rows]
    (responses, runs), (more, other) = first.frames(spark), second.frames(spark)
    return responses, runs, responses.union(more), runs.union(other)


def contents(s: TableStore) -> dict:
    return {name: sorted(map(str, s.read(name).collect())) for name in
            ("game_headers", "team_comparisons", "box_score_lines")}


def test_audit_files_are_read_back_and_no_failure_outlives_its_cause(spark, scratch_dir):
    s = store(spark, scratch_dir)
    broken = ResponseLog(*LogBuilder().game(1, c="null").game(2, h=header(2, Round=None)).frames(spark))
    s.write_failure_lines(broken.failure_log(), broken.runs)
    lines = [r.value for r in s.read_failure_lines().collect()]
    assert len(lines) == 4 and lines[0] == ("failed_url: https://stats.example.invalid/api/Comparison?gamecode=1"
                                            "&seasoncode=E2024  ---  status_code: 200")
    summary = broken.run_summary()
    s.write_run_summaries(summary)
    assert s.read_run_summaries(summary.schema).collect() == summary.collect()
    mended = ResponseLog(*LogBuilder().game(1).game(2).frames(spark))
    s.write_failure_lines(mended.failure_log(), mended.runs)
    assert s.read_failure_lines().count() == 0
