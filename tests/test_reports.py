"""Reports over a made-up season of three games, with results worked out by hand.

ONE beats TWO 80-70 (game 1) and draws 75-75 (game 3); TWO beats SIX 90-60 (game 4).
Game 1's header is stored twice, and team codes carry blanks here and there.
"""

from __future__ import annotations

import datetime

import pytest

from courtside.operators import players, stored, teams
from courtside.schemas import BOX_SCORE_LINES, GAME_HEADERS, TEAM_COMPARISONS

SEASON = "E2024"


def rows_of(df) -> set:
    return {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()}


@pytest.fixture(scope="module")
def headers(spark):
    games = [("001", "ONE", "TWO ", 80, 70, "A, ANN", "B, BEN", "R1", "R2", datetime.date(2024, 10, 5), (20, 10)),
             ("001", "ONE", "TWO ", 80, 70, "A, ANN", "B, BEN", "R1", "R2", datetime.date(2024, 10, 5), (20, 10)),
             ("003", "TWO", "ONE", 75, 75, "B, BEN", "A, ANN ", "R2", None, datetime.date(2023, 10, 5), (15, None)),
             ("004", "TWO", "SIX", 90, 60, "C, CIM", None, "R1", "R1", None, (30, 12))]
    out = []
    for code, a, b, score_a, score_b, coach_a, coach_b, r1, r2, date, (qa, qb) in games:
        row = dict.fromkeys(GAME_HEADERS.names) | dict(
            game_id=f"{SEASON}_{code}", game=f"{a}-{b}", round=1, phase="REGULARSEASON", season_code=SEASON, date=date,
            team_id_a=a, team_id_b=b, score_a=score_a, score_b=score_b, coach_a=coach_a, coach_b=coach_b,
            referee_1=r1, referee_2=r2, score_quarter_1_a=qa, score_quarter_1_b=qb)
        out.append(tuple(row[name] for name in GAME_HEADERS.names))
    return spark.createDataFrame(out, GAME_HEADERS)


@pytest.fixture(scope="module")
def lines(spark):
    def line(code: str, pid: str, team: str, starter: float, **stats) -> tuple:
        row = dict.fromkeys(BOX_SCORE_LINES.names, 0) | dict(
            game_player_id=f"{SEASON}_{code}_{pid}", game_id=f"{SEASON}_{code}", game="A-B", round=1,
            phase="REGULARSEASON", season_code=SEASON, player_id=pid, is_starter=starter, is_playing=1.0, team_id=team,
            dorsal="7", player=f"NAME, {pid}", minutes="10:30") | stats
        return tuple(float(v) if k.startswith("is_") else v for k, v in row.items())

    made = [line("001", "P1", "ONE", 1.0, points=60, total_rebounds=10, offensive_rebounds=4, defensive_rebounds=6,
                 assists=11, two_points_made=20, two_points_attempted=30),
            line("001", "P2", "ONE ", 0.0, points=20, total_rebounds=12, assists=9, player="Náme, p2"),
            line("001", "P3", "TWO", 1.0, points=69, minutes=None, two_points_made=1, two_points_attempted=4),
            line("003", "P1", "TWO", 1.0, points=30, two_points_made=0, two_points_attempted=10),
            line("003", "P2", "ONE", 0.0, points=None, player="NAME, P2")]
    return spark.createDataFrame([*made, made[0]], BOX_SCORE_LINES)


@pytest.fixture(scope="module")
def comparisons(spark):
    row = dict.fromkeys(TEAM_COMPARISONS.names) | dict(
        game_id=f"{SEASON}_001", round=1, phase="REGULARSEASON", season_code=SEASON, points_starters_a=60,
        points_bench_a=20, points_starters_b=69, points_bench_b=1, assists_bench_a=9)
    return spark.createDataFrame([tuple(row.values())] * 2, TEAM_COMPARISONS)


def test_team_reports(headers, comparisons):
    phase = "REGULARSEASON"
    assert rows_of(teams.team_standings(headers)) == {
        (SEASON, phase, "ONE", 2, 1, 0, 155, 145), (SEASON, phase, "TWO", 3, 1, 1, 235, 215), (SEASON, phase, "SIX", 1, 0, 1, 60, 90)}
    assert rows_of(teams.head_to_head(headers)) == {(SEASON, "ONE", "TWO", 2, 1, 0, 155, 145), (SEASON, "SIX", "TWO", 1, 0, 1, 60, 90)}
    assert rows_of(teams.coach_records(headers)) == {
        (SEASON, "A, ANN", 2, 1, 0, ("ONE",)), (SEASON, "B, BEN", 2, 0, 1, ("TWO",)), (SEASON, "C, CIM", 1, 1, 0, ("TWO",))}
    assert {r[:3] for r in rows_of(teams.referee_workload(headers))} == {(SEASON, "R1", 2), (SEASON, "R2", 2)}
    first = {r.team_id: r.q1_average for r in teams.quarter_scoring(headers).collect()}
    assert first["ONE"] == 20 and first["TWO"] == pytest.approx((10 + 15 + 30) / 3) and first["SIX"] == 12
    totals = {r.team_id: (r.games, r.points_starters, r.points_bench, r.assists_bench)
              for r in teams.team_comparison_totals(comparisons, headers).collect()}
    assert totals["ONE"][:3] == (1, 60, 20) and totals["TWO"][:3] == (1, 69, 1) and totals["ONE"][3] == 9


def test_player_reports(headers, lines):
    double = {r.player_id: (r.lines, r.double_doubles, r.triple_doubles) for r in players.double_doubles(lines).collect()}
    assert double == {"P1": (2, 1, 1), "P2": (2, 1, 0), "P3": (1, 0, 0)}
    form = {(r.player_id, r.game_code): (r.games_so_far, r.rolling_points) for r in players.player_rolling_form(lines).collect()}
    assert form == {("P1", 1): (1, 60), ("P1", 3): (2, 45), ("P2", 1): (1, 20), ("P3", 1): (1, 69)}
    assert rows_of(players.transferred_players(lines)) == {("P1", SEASON, "ONE", 1, 1, 1), ("P1", SEASON, "TWO", 1, 3, 3)}
    shots = {r.player_id: (r.two_points_made, r.two_points_attempted, r.two_points_percentage)
             for r in players.shooting_totals(lines).collect()}
    assert shots["P1"] == (20, 40, 0.5) and shots["P3"] == (1, 4, 0.25) and shots["P2"][2] is None
    career = {r.player_id: (r.seasons, r.games_played, r.lines, r.points, r.total_rebounds, r.assists)
              for r in players.player_career_totals(lines).collect()}
    assert career["P1"] == (1, 2, 2, 90, 10, 11) and career["P2"] == (1, 2, 2, 20, 12, 9)
    assert rows_of(players.player_names(lines)) == {
        ("P1", "NAME, P1", 1, 1), ("P2", "Náme, p2", 2, 1), ("P3", "NAME, P3", 1, 1)}
    leaders = sorted((r["rank"], r.player_id, r.points_average) for r in players.season_leaders(lines, 1).collect())
    assert leaders == [(1, "P3", 69.0), (2, "P1", 45.0), (3, "P2", 20.0)]
    log = {(r.player_id, r.game_code): (r.seconds, r.date) for r in players.player_game_log(lines, headers).collect()}
    assert log["P1", 1] == (630, datetime.date(2024, 10, 5)) and log["P3", 1][0] is None and len(log) == 5


def test_stored_table_checks(headers, lines, comparisons):
    scores = {r.game_id[-1]: (r.points_a, r.points_b, r.lines, r.matches)
              for r in stored.box_vs_header_scores(headers, lines).collect()}
    assert scores == {"1": (80, 69, 3, False), "3": (30, 0, 2, False), "4": (0, 0, 0, False)}
    points = stored.comparison_vs_box_points(comparisons, lines, headers).first()
    assert tuple(points)[5:] == (60, 20, 69, 0, False)
    assert rows_of(stored.orphan_games(headers, comparisons, lines)) == {
        (f"{SEASON}_003", SEASON, True, False, True), (f"{SEASON}_004", SEASON, True, False, False)}
    assert rows_of(stored.missing_game_codes(headers)) == {(SEASON, 2, 2, 1)}
    assert rows_of(stored.season_code_check(headers)) == {(f"{SEASON}_003", datetime.date(2023, 10, 5), SEASON, "E2023")}
    assert rows_of(stored.rebound_total_mismatch(lines)) == {(f"{SEASON}_001_P2", SEASON, 0, 0, 12, 12)}
    assert stored.conflicting_lines(lines).count() == 0
    changed = lines.where("player_id = 'P3'").replace(69, 70, "points").union(lines)
    assert rows_of(stored.conflicting_lines(changed)) == {(f"{SEASON}_001_P3", 2, ("points",))}
