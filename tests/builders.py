"""Small made-up response logs for edge-case tests.

Every payload here is invented for the tests; names, teams and numbers are
placeholders, not real game data.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import SparkSession

from courtside.schemas import RESPONSES, RUNS

RUN = "20250101_000000"
SEASON = "E2024"
START = datetime.datetime(2025, 1, 1, 0, 0, 0)


def header(game_code: int, phase: str = "REGULAR SEASON", **overrides) -> dict:
    body = {"Round": 1, "Date": "05/10/2024", "Phase": phase, "TeamA": "Team One",
            "TeamB": "Team Two", "CodeTeamA": "ONE", "CodeTeamB": "TWO", "ScoreA": 80,
            "ScoreB": 75, "CoachA": "COACH, A", "CoachB": "COACH, B", "Capacity": 1000,
            "wid": f"w{game_code}", "FoultsA": 10, "FoultsB": 12}
    body.update(overrides)
    return {k: v for k, v in body.items() if v is not _DROP}


_DROP = object()


def drop() -> object:
    """Marker removing a key from a payload built with overrides."""
    return _DROP


def player(pid: str, team: str = "ONE", points=10, **overrides) -> dict:
    body = {"Player_ID": f"{pid}  ", "IsStarter": 1, "IsPlaying": 1, "Team": team,
            "Dorsal": "7", "Player": f"SURNAME, {pid}", "Minutes": "20:00", "Points": points,
            "FieldGoalsMade2": 2, "FieldGoalsAttempted2": 4, "FieldGoalsMade3": 1,
            "FieldGoalsAttempted3": 3, "FreeThrowsMade": 1, "FreeThrowsAttempted": 2,
            "OffensiveRebounds": 1, "DefensiveRebounds": 2, "TotalRebounds": 3,
            "Assistances": 4, "Steals": 1, "Turnovers": 2, "BlocksFavour": 0,
            "BlocksAgainst": 0, "FoulsCommited": 2, "FoulsReceived": 3, "Valuation": 12,
            "Plusminus": 5}
    body.update(overrides)
    return {k: v for k, v in body.items() if v is not _DROP}


def boxscore(blocks: list[list[dict]] | None = None, quarters: int = 2) -> dict:
    if blocks is None:
        blocks = [[player("P1"), player("P2")], [player("P3", "TWO")]]
    return {"ByQuarter": [{"Team": f"Team {i}"} for i in range(quarters)],
            "Stats": [{"Team": f"Team {i}", "PlayersStats": ps} for i, ps in enumerate(blocks)]}


def comparison(**overrides) -> dict:
    body = {"DefensiveReboundsA": 20, "DefensiveReboundsB": 22, "PointsStartersA": 40,
            "PointsBenchA": 40, "PointsStartersB": 35, "PointsBenchB": 40}
    body.update(overrides)
    return body


def encode(body) -> str | None:
    if body is None or isinstance(body, str):
        return body
    return json.dumps(body)


class LogBuilder:
    """Builds api_responses rows game by game, in call order."""

    def __init__(self, run: str = RUN, season: str = SEASON):
        self.run, self.season = run, season
        self.rows: list[tuple] = []
        self.clock = START

    def request(self, game_code: int, api: str, body, status: int | None = 200,
                attempt: int = 1) -> "LogBuilder":
        self.clock += datetime.timedelta(seconds=1)
        url = f"https://stats.example.invalid/api/{api}?gamecode={game_code}&seasoncode={self.season}"
        self.rows.append((len(self.rows) + 1, self.run, self.season, game_code, api, attempt,
                          url, status, encode(body), self.clock))
        return self

    def game(self, game_code: int, h=None, b=None, c=None, attempt: int = 1) -> "LogBuilder":
        self.request(game_code, "Header", header(game_code) if h is None else h, attempt=attempt)
        self.request(game_code, "Boxscore", boxscore() if b is None else b, attempt=attempt)
        self.request(game_code, "Comparison", comparison() if c is None else c, attempt=attempt)
        return self

    def frames(self, spark: SparkSession, limit: int = 50, start: int | None = None):
        responses = spark.createDataFrame(self.rows, RESPONSES)
        runs = spark.createDataFrame(
            [(self.run, "test_league", self.season, start, limit,
              ["Header", "Boxscore", "Comparison"], START)], RUNS)
        return responses, runs
