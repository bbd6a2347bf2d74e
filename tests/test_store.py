"""Table store writes: set appends, partition rewrites, restart and rebuild."""

from __future__ import annotations

import os
import re
import uuid

from courtside.plans.ingest import INGEST_STEPS, ingest, rebuild
from courtside.plans.response_log import ResponseLog
from courtside.schemas import FAILURE_LOG
from courtside.sources.store import TableStore
from tests.builders import LogBuilder, header


def store(spark, scratch_dir) -> TableStore:
    return TableStore(spark, os.path.join(scratch_dir, uuid.uuid4().hex))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def full_log(spark):
    b = LogBuilder()
    for code in range(1, 5):
        b.game(code)
    b.game(5, h=header(5, Round=None))
    return ResponseLog(*b.frames(spark))


def tables(s: TableStore):
    return {name: rows_of(s.read(name)) for name in
            ["bronze", "failure_log", "team_comparisons", "box_score_lines", "game_headers"]}


def test_restart_after_any_step_equals_one_uninterrupted_ingest(spark, scratch_dir):
    whole = store(spark, scratch_dir)
    ingest(full_log(spark), whole)
    expected = tables(whole)
    for cut in range(1, len(INGEST_STEPS)):
        s = store(spark, scratch_dir)
        ingest(full_log(spark), s, steps=INGEST_STEPS[:cut])
        ingest(full_log(spark), s)
        assert tables(s) == expected


def test_side_files_of_many_runs_are_written_by_several_tasks(spark, scratch_dir):
    s = store(spark, scratch_dir)
    runs = spark.createDataFrame([(f"R{i}", "E2024") for i in range(40)], "run_stamp string, season_code string")
    failures = spark.createDataFrame([("R1", "E2024", 1, "Header", "u", 404, "not_json")], FAILURE_LOG)
    s.write_failure_lines(failures, runs)
    files = spark.read.text(s.path("failure_lines")).inputFiles()
    assert len(files) == 40
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
