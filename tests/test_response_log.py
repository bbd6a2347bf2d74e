"""Ingest rules on small made-up response logs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtside.plans.response_log import ResponseLog
from tests.builders import LogBuilder, boxscore, comparison, drop, header, player


def log_of(spark, builder: LogBuilder, **kw) -> ResponseLog:
    return ResponseLog(*builder.frames(spark, **kw))


def failures(rl: ResponseLog) -> list[tuple]:
    return sorted((r.game_code, r.api, r.reason) for r in rl.failure_log().collect())


def test_clean_game_flattens_to_all_tables(spark):
    rl = log_of(spark, LogBuilder().game(1))
    assert rl.headers().count() == 1
    assert rl.comparisons().count() == 1
    lines = rl.box_score_lines().orderBy("player_id").collect()
    assert [r.player_id for r in lines] == ["P1", "P2", "P3"]
    assert lines[0].game_player_id == "E2024_001_P1"
    assert lines[0].game == "Team 0-Team 1"
    assert failures(rl) == []


def test_three_empty_bodies_fail_three_times_and_land_nothing(spark):
    rl = log_of(spark, LogBuilder().game(1, h="", b="", c=""))
    assert rl.bronze().count() == 0
    assert rl.headers().count() == 0
    assert failures(rl) == [(1, "Boxscore", "not_json"), (1, "Comparison", "not_json"),
                            (1, "Header", "not_json")]


def test_header_without_round_voids_the_game(spark):
    rl = log_of(spark, LogBuilder().game(1, h=header(1, Round=drop())))
    assert rl.bronze().count() == 3
    assert rl.headers().count() + rl.comparisons().count() + rl.box_score_lines().count() == 0
    assert failures(rl) == [(1, "Boxscore", "no_context"), (1, "Comparison", "no_context"),
                            (1, "Header", "bad_header")]


def test_quoted_padded_round_is_valid(spark):
    rl = log_of(spark, LogBuilder().game(1, h=header(1, Round="07")))
    assert rl.headers().first()["round"] == 7


def test_impossible_date_keeps_the_row_with_null_date(spark):
    rl = log_of(spark, LogBuilder().game(1, h=header(1, Date="30/02/2025")))
    assert rl.headers().first()["date"] is None


def test_empty_comparison_object_gives_a_null_row(spark):
    rl = log_of(spark, LogBuilder().game(1, c={}))
    row = rl.comparisons().first()
    assert row.defensive_rebounds_a is None and row.max_lead_b is None
    assert failures(rl) == []


def test_null_comparison_lands_but_fails(spark):
    rl = log_of(spark, LogBuilder().game(1, c="null"))
    assert rl.bronze().where("api = 'Comparison'").count() == 1
    assert rl.comparisons().count() == 0
    assert failures(rl) == [(1, "Comparison", "bad_comparison")]


def test_player_missing_points_cuts_the_roster(spark):
    box = boxscore([[player("P1"), player("P2"), player("P3", Points=drop()), player("P4")],
                    [player("P5", "TWO")]])
    rl = log_of(spark, LogBuilder().game(1, b=box))
    assert sorted(r.player_id for r in rl.box_score_lines().collect()) == ["P1", "P2"]
    assert failures(rl) == [(1, "Boxscore", "bad_boxscore")]
    check = rl.roster_check().first()
    assert (check.listed, check.kept, check.error) == (5, 2, "missing_key")


def test_player_with_null_points_is_kept(spark):
    box = boxscore([[player("P1"), player("P2"), player("P3", points=None)]])
    rl = log_of(spark, LogBuilder().game(1, b=box))
    lines = {r.player_id: r.points for r in rl.box_score_lines().collect()}
    assert lines == {"P1": 10, "P2": 10, "P3": None}
    assert failures(rl) == []


def test_null_player_id_is_an_error(spark):
    box = boxscore([[player("P1"), player("P2", Player_ID=None)]])
    rl = log_of(spark, LogBuilder().game(1, b=box))
    assert [r.player_id for r in rl.box_score_lines().collect()] == ["P1"]
    assert rl.roster_check().first().error == "null_required"


def test_empty_first_roster_keeps_no_player(spark):
    box = boxscore([[], [player("P3", "TWO")]])
    rl = log_of(spark, LogBuilder().game(1, b=box))
    assert rl.box_score_lines().count() == 0
    assert failures(rl) == [(1, "Boxscore", "bad_boxscore")]
    assert rl.roster_check().first().error == "bad_block"


def test_empty_stats_is_not_a_failure(spark):
    box = {"ByQuarter": [{"Team": "A"}, {"Team": "B"}], "Stats": []}
    rl = log_of(spark, LogBuilder().game(1, b=box))
    assert rl.box_score_lines().count() == 0
    assert failures(rl) == []


def test_single_quarter_entry_is_an_error(spark):
    rl = log_of(spark, LogBuilder().game(1, b=boxscore(quarters=1)))
    assert rl.box_score_lines().count() == 0
    assert rl.roster_check().first().error == "few_quarters"


def test_boolean_flags_become_doubles(spark):
    box = boxscore([[player("P1", IsStarter=True, IsPlaying=False)]])
    rl = log_of(spark, LogBuilder().game(1, b=box))
    row = rl.box_score_lines().first()
    assert (row.is_starter, row.is_playing) == (1.0, 0.0)


def test_throttled_attempt_then_clean_attempt_counts_once(spark):
    b = LogBuilder()
    b.request(1, "Header", header(1)).request(1, "Boxscore", boxscore())
    b.request(1, "Comparison", {"message": "Too many requests"}, status=429)
    b.game(1, attempt=2)
    rl = log_of(spark, b)
    acc = rl.accepted_attempts().first()
    assert (acc.attempts, acc.spoiled_attempts, acc.accepted_attempt, acc.requests) == (2, 1, 2, 3)
    assert rl.phase_counts().first().total_number_of_games == 1
    assert failures(rl) == []
    assert rl.box_score_lines().count() == 3


def test_failure_budget_cuts_the_season_after_the_crossing_game(spark):
    b = LogBuilder()
    for code in range(1, 6):
        b.game(code)
    for code in range(6, 30):
        b.game(code, h="", b="", c="")
    rl = log_of(spark, b)
    cut = {r.game_code: r for r in rl.season_cutoff().collect()}
    assert cut[22].kept and not cut[23].kept
    assert cut[22].failures_before == 48
    counts = rl.failure_counts().first()
    assert counts.failed_requests == 51
    alert = rl.cutoff_alerts().first()
    assert (alert.stop_game_code, alert.reason, alert.failures) == (22, "failures", 51)


def test_fourth_final_four_game_ends_the_season(spark):
    b = LogBuilder()
    for code in range(1, 8):
        b.game(code, h=header(code, phase="FINAL FOUR"))
    rl = log_of(spark, b)
    kept = sorted(r.game_code for r in rl.season_cutoff().where("kept").collect())
    assert kept == [1, 2, 3, 4]
    assert rl.phase_counts().first().number_of_final_four_games == 4


def test_pending_game_blocks_publication_of_later_games(spark):
    b = LogBuilder().game(1)
    b.request(2, "Header", None, status=None)
    b.game(3)
    rl = log_of(spark, b)
    pending = rl.pending_games().collect()
    assert [(r.game_code, r.first_pending) for r in pending] == [(2, True)]
    published = {r.game_id for r in rl.headers(publish_only=True).collect()}
    assert published == {"E2024_001"}
    assert {r.game_id for r in rl.headers().collect()} == {"E2024_001", "E2024_003"}


def test_unknown_phase_is_listed_with_its_url(spark):
    rl = log_of(spark, LogBuilder().game(1, h=header(1, phase="FRIENDLY")))
    row = rl.unknown_phases().first()
    assert row.phase_label == "Friendly" and row.url.endswith("gamecode=1&seasoncode=E2024")
    summary = rl.run_summary().first()
    assert summary.total_number_of_games == 1 and summary.number_of_regular_season_games == 0
    assert [(u.phase, u.url) for u in summary.unknown_phase] == [("Friendly", row.url)]


def test_repeated_response_ids_count_once(spark):
    b = LogBuilder().game(1)
    b.rows.append(b.rows[0])
    rl = log_of(spark, b)
    assert rl.accepted_attempts().first().requests == 3
    assert rl.bronze().count() == 3


def test_result_does_not_depend_on_row_order_or_partitioning(spark):
    b = LogBuilder().game(1).game(2, c={}).game(3, b="")
    responses, runs = b.frames(spark)
    one = ResponseLog(responses, runs).box_score_lines().collect()
    shuffled = responses.repartition(7).orderBy(F.rand(3))
    two = ResponseLog(shuffled, runs).box_score_lines().collect()
    assert sorted(one) == sorted(two)


def test_a_kept_log_takes_no_memory_and_leaves_no_files(spark):
    log = log_of(spark, LogBuilder().game(1).game(2))
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    lines = log.persist_detail().box_score_lines(publish_only=True)
    files = [f.removeprefix("file:") for f in lines.inputFiles()]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held
    kept = {tuple(r) for r in lines.collect()}
    log.unpersist()
    assert files and not any(os.path.exists(f) for f in files)
    assert kept == {tuple(r) for r in log.box_score_lines(publish_only=True).collect()}


def test_a_log_kept_twice_stays_until_released_twice(spark):
    log = ResponseLog(*LogBuilder().game(1).frames(spark))  # made up for the test
    path = log.persist_detail()._detail_path
    log.persist_detail().unpersist()
    assert log._detail_path == path and log.headers().count() == 1
    log.unpersist()
    assert log._detail_path is None
