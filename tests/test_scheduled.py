"""Resuming ingest and the comparison of stored tables with the response log."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtside.plans.ingest import FLAT_TABLES, rebuild, run_ingest, season_starts, stored_vs_log
from courtside.plans.response_log import ResponseLog
from courtside.schemas import STORED_TABLES
from courtside.sources.store import TableStore
from courtside.sources.tables import read_table
from tests.builders import LogBuilder
from tests.conftest import data_root

SEASON = "E2025"


def _tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return read_table(spark, folder, "api_responses"), read_table(spark, folder, "ingest_runs")


def test_only_the_first_season_resumes_or_takes_the_start_code(spark):
    _, runs = _tables(spark)
    headers = spark.createDataFrame([("E2024", "E2024_009"), ("E2024", "E2024_1000")],
                                    "season_code string, game_id string")
    assert season_starts(spark, headers, runs, ["E2024", "E2025"]) == {"E2024": 1001, "E2025": 1}
    assert season_starts(spark, headers, runs, ["E2024", "E2025"], 5) == {"E2024": 5, "E2025": 1}
    assert season_starts(spark, headers, runs) == {"E2025": 1}
    assert season_starts(spark, headers, runs.limit(0)) == {}


def test_scheduled_ingest_adds_only_games_after_the_latest_stored_one(spark, scratch_dir):
    responses, runs = _tables(spark)
    whole = ResponseLog(responses, runs, [SEASON]).headers(publish_only=True)
    code = F.split_part("game_id", F.lit("_"), F.lit(2)).cast("long")
    middle = whole.agg(F.percentile_approx(code, 0.5)).first()[0]
    store = TableStore(spark, os.path.join(scratch_dir, "scheduled"))
    # A gap below the latest stored game stays a gap.
    store.append_distinct("game_headers", whole.where(code == middle))
    run_ingest(spark, responses, runs, store, [SEASON])
    codes = {r[0] for r in store.read("game_headers").select(code).collect()}
    assert min(codes) == middle and len(codes) > 1
    lines = store.read("box_score_lines").agg(F.min(code)).first()[0]
    assert lines > middle
    for side in ("bronze", "run_summaries"):
        assert store.exists(side)
    before = store.read("game_headers").count()
    run_ingest(spark, responses, runs, store, [SEASON])
    assert store.read("game_headers").count() == before


def test_tables_rebuilt_from_the_log_agree_with_it(spark, scratch_dir):
    responses, runs = _tables(spark)
    log = ResponseLog(responses, runs, [SEASON])
    store = TableStore(spark, os.path.join(scratch_dir, "rebuilt"))
    rebuild(log, store)
    stored = {name: store.read(name) for name in FLAT_TABLES}
    log = ResponseLog(responses, runs, [SEASON])
    assert {r.status for r in stored_vs_log(log, stored).select("status").distinct().collect()} == {"same"}

    game = stored["game_headers"].agg(F.min("game_id")).first()[0]
    changed = F.when(F.col("game_id") == game, F.lit("changed")).otherwise(F.col("stadium"))
    stored["game_headers"] = stored["game_headers"].withColumn("stadium", changed)
    stored["team_comparisons"] = stored["team_comparisons"].where(F.col("game_id") != game)
    stored["box_score_lines"] = stored["box_score_lines"].limit(0)
    got = {r.table_name: tuple(r)[2:] for r in stored_vs_log(log, stored).where(F.col("game_id") == game).collect()}
    assert got["game_headers"] == (1, 1, 0, "differs")
    assert got["team_comparisons"] == (0, 1, 0, "not_stored")
    assert got["box_score_lines"][0] == 0 and got["box_score_lines"][3] == "not_stored"


def test_stored_rows_are_not_gathered_by_season_to_compare_them(spark):
    responses, runs = LogBuilder().game(1).frames(spark)  # made up for the test
    stored = {name: spark.createDataFrame([], STORED_TABLES[name]) for name in FLAT_TABLES}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = stored_vs_log(ResponseLog(responses, runs), stored)
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin [season_code" not in plan
    assert rows.count() == 3
