"""Declared schemas of every table and the payload-key to column tables.

Payload keys are case-sensitive and keep the source's spelling (``FoultsA``,
``FoulsCommited``, ``Assistances``); the column names are ours.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Log of raw endpoint responses, one row per HTTP request of an ingest run.
RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_stamp", T.StringType()),
    T.StructField("season_code", T.StringType()),
    T.StructField("game_code", T.LongType()),
    T.StructField("api", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# Parameters of each ingest run and season.
RUNS = T.StructType([
    T.StructField("run_stamp", T.StringType()),
    T.StructField("competition", T.StringType()),
    T.StructField("season_code", T.StringType()),
    T.StructField("game_code_start", T.LongType()),
    T.StructField("failed_extractions_limit", T.LongType()),
    T.StructField("apis", T.ArrayType(T.StringType())),
    T.StructField("started_at", T.TimestampNTZType()),
])

# Bronze envelope: one row per landed JSON response.
BRONZE = T.StructType([
    T.StructField("season_code", T.StringType()),
    T.StructField("game_code", T.LongType()),
    T.StructField("api", T.StringType()),
    T.StructField("ingestion_time", T.StringType()),
    T.StructField("raw_json", T.StringType()),
])

# Header payload key -> stored column, in stored column order after the
# derived game_id, game, date, round, phase and season_code.
HEADER_FIELDS = [
    ("score_a", "ScoreA", "long"),
    ("score_b", "ScoreB", "long"),
    ("team_a", "TeamA", "string"),
    ("team_b", "TeamB", "string"),
    ("team_id_a", "CodeTeamA", "string"),
    ("team_id_b", "CodeTeamB", "string"),
    ("coach_a", "CoachA", "string"),
    ("coach_b", "CoachB", "string"),
    ("game_time", "GameTime", "string"),
    ("remaining_partial_time", "RemainingPartialTime", "string"),
    ("referee_1", "Referee1", "string"),
    ("referee_2", "Referee2", "string"),
    ("referee_3", "Referee3", "string"),
    ("stadium", "Stadium", "string"),
    ("capacity", "Capacity", "long"),
    ("w_id", "wid", "string"),
    ("fouls_a", "FoultsA", "long"),
    ("fouls_b", "FoultsB", "long"),
    ("timeouts_a", "TimeoutsA", "long"),
    ("timeouts_b", "TimeoutsB", "long"),
    ("score_quarter_1_a", "ScoreQuarter1A", "long"),
    ("score_quarter_1_b", "ScoreQuarter1B", "long"),
    ("score_quarter_2_a", "ScoreQuarter2A", "long"),
    ("score_quarter_2_b", "ScoreQuarter2B", "long"),
    ("score_quarter_3_a", "ScoreQuarter3A", "long"),
    ("score_quarter_3_b", "ScoreQuarter3B", "long"),
    ("score_quarter_4_a", "ScoreQuarter4A", "long"),
    ("score_quarter_4_b", "ScoreQuarter4B", "long"),
]

# Overtime columns are part of the stored header but never filled.
EXTRA_TIME_COLUMNS = [f"score_extra_time_{q}_{side}" for q in range(1, 5) for side in ("a", "b")]

# Comparison payload key -> stored column, in stored column order.
COMPARISON_FIELDS = [
    ("defensive_rebounds_a", "DefensiveReboundsA"),
    ("defensive_rebounds_b", "DefensiveReboundsB"),
    ("offensive_rebounds_a", "OffensiveReboundsA"),
    ("offensive_rebounds_b", "OffensiveReboundsB"),
    ("turnovers_starters_a", "TurnoversStartersA"),
    ("turnovers_starters_b", "TurnoversStartersB"),
    ("turnovers_bench_a", "TurnoversBenchA"),
    ("turnovers_bench_b", "TurnoversBenchB"),
    ("steals_starters_a", "StealsStartersA"),
    ("steals_starters_b", "StealsStartersB"),
    ("steals_bench_a", "StealsBenchA"),
    ("steals_bench_b", "StealsBenchB"),
    ("assists_starters_a", "AssistsStartersA"),
    ("assists_starters_b", "AssistsStartersB"),
    ("assists_bench_a", "AssistsBenchA"),
    ("assists_bench_b", "AssistsBenchB"),
    ("points_starters_a", "PointsStartersA"),
    ("points_starters_b", "PointsStartersB"),
    ("points_bench_a", "PointsBenchA"),
    ("points_bench_b", "PointsBenchB"),
    ("max_a", "maxA"),
    ("max_b", "maxB"),
    ("max_lead_a", "maxLeadA"),
    ("max_lead_b", "maxLeadB"),
]

# Box-score player statistic key -> stored bigint column, in stored order.
PLAYER_STAT_FIELDS = [
    ("points", "Points"),
    ("two_points_made", "FieldGoalsMade2"),
    ("two_points_attempted", "FieldGoalsAttempted2"),
    ("three_points_made", "FieldGoalsMade3"),
    ("three_points_attempted", "FieldGoalsAttempted3"),
    ("free_throws_made", "FreeThrowsMade"),
    ("free_throws_attempted", "FreeThrowsAttempted"),
    ("offensive_rebounds", "OffensiveRebounds"),
    ("defensive_rebounds", "DefensiveRebounds"),
    ("total_rebounds", "TotalRebounds"),
    ("assists", "Assistances"),
    ("steals", "Steals"),
    ("turnovers", "Turnovers"),
    ("blocks_favour", "BlocksFavour"),
    ("blocks_against", "BlocksAgainst"),
    ("fouls_committed", "FoulsCommited"),
    ("fouls_received", "FoulsReceived"),
    ("valuation", "Valuation"),
    ("plus_minus", "Plusminus"),
]

# Every key a player object must carry, in the order they are read.
PLAYER_REQUIRED_KEYS = ["Player_ID", "Team", "IsStarter", "IsPlaying", "Dorsal", "Player",
                        "Minutes"] + [key for _, key in PLAYER_STAT_FIELDS]


def _struct(spec: list[tuple[str, str]]) -> T.StructType:
    types = {"string": T.StringType(), "long": T.LongType(), "double": T.DoubleType(),
             "date": T.DateType()}
    return T.StructType([T.StructField(name, types[kind]) for name, kind in spec])


GAME_HEADERS = _struct(
    [("game_id", "string"), ("game", "string"), ("date", "date"), ("round", "long"),
     ("phase", "string"), ("season_code", "string")]
    + [(name, kind) for name, _, kind in HEADER_FIELDS]
    + [(name, "long") for name in EXTRA_TIME_COLUMNS])

TEAM_COMPARISONS = _struct(
    [("game_id", "string"), ("round", "long"), ("phase", "string"), ("season_code", "string")]
    + [(name, "long") for name, _ in COMPARISON_FIELDS])

BOX_SCORE_LINES = _struct(
    [("game_player_id", "string"), ("game_id", "string"), ("game", "string"),
     ("round", "long"), ("phase", "string"), ("season_code", "string"),
     ("player_id", "string"), ("is_starter", "double"), ("is_playing", "double"),
     ("team_id", "string"), ("dorsal", "string"), ("player", "string"),
     ("minutes", "string")]
    + [(name, "long") for name, _ in PLAYER_STAT_FIELDS])

SEASON_STAT_METRICS = [
    "points_average", "two_points_percentage", "three_points_percentage",
    "free_throw_percentage", "average_offensive_rebounds", "average_defensive_rebounds",
    "average_total_rebounds", "average_assists", "average_steals",
]

PLAYER_SEASON_STATS = _struct(
    [("player_id", "string"), ("player", "string"), ("season_code", "string")]
    + [(name, "double") for name in SEASON_STAT_METRICS])

FAILURE_LOG = _struct(
    [("run_stamp", "string"), ("season_code", "string"), ("game_code", "long"),
     ("api", "string"), ("url", "string"), ("status_code", "long"), ("reason", "string")])

STORED_TABLES = {
    "game_headers": GAME_HEADERS,
    "team_comparisons": TEAM_COMPARISONS,
    "box_score_lines": BOX_SCORE_LINES,
}

TABLE_SCHEMAS = {
    "api_responses": RESPONSES,
    "ingest_runs": RUNS,
    "player_season_stats": PLAYER_SEASON_STATS,
    **STORED_TABLES,
}
