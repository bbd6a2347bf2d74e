"""Attempts of the response log: which attempt of a game is accepted.

A run fetches Header, Boxscore and Comparison of a game under one attempt
number.  A 429 or a transport error (null status) on any of them spoils the
attempt; the game is retried under the next number.  The first unspoiled
attempt is the game's accepted attempt; a game with none is pending.

Copies of a log row share its ``response_id`` and count once.  Every
aggregation here is keyed by game or attempt and pre-aggregates map-side, so a
game retried thousands of times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAME_KEY = ["run_stamp", "season_code", "game_code"]
RUN_KEY = ["run_stamp", "season_code"]
ATTEMPT_KEY = GAME_KEY + ["attempt"]


def spoiled_row(status: str = "status_code"):
    s = F.col(status)
    return s.isNull() | (s == 429)


def attempt_outcomes(log: DataFrame) -> DataFrame:
    """One row per attempt: spoiled flag, requests, 429 and transport-error
    rows and the last arrival time.

    Copies are removed first on a narrow projection (no bodies), keyed by
    attempt and response id, so the hot game's copies spread by attempt."""
    spoiled = spoiled_row()
    narrow = (log.select(*ATTEMPT_KEY, "response_id", "status_code", "fetched_at")
              .dropDuplicates(ATTEMPT_KEY + ["response_id"]))
    return (narrow.groupBy(*ATTEMPT_KEY)
            .agg(F.max(spoiled.cast("int")).alias("spoiled_flag"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status_code") == 429, 1)).alias("throttled"),
                 F.count(F.when(F.col("status_code").isNull(), 1)).alias("transport_errors"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .withColumn("spoiled", F.col("spoiled_flag") == 1)
            .drop("spoiled_flag"))


def game_attempts(outcomes: DataFrame) -> DataFrame:
    """Per run, season and game: attempt counts and the accepted attempt."""
    ok = ~F.col("spoiled")
    first_ok = F.min(F.when(ok, F.struct("attempt", "requests")))
    return (outcomes.groupBy(*GAME_KEY)
            .agg(F.count("attempt").alias("attempts"),
                 F.sum(F.col("spoiled").cast("long")).alias("spoiled_attempts"),
                 first_ok.alias("first_ok"),
                 F.sum("throttled").alias("throttled"),
                 F.sum("transport_errors").alias("transport_errors"),
                 F.max("last_fetched_at").alias("last_fetched_at"))
            .withColumn("accepted_attempt", F.col("first_ok.attempt"))
            .withColumn("accepted_requests", F.coalesce(F.col("first_ok.requests"), F.lit(0)))
            .drop("first_ok"))


def accepted_attempts(log: DataFrame) -> DataFrame:
    """The first attempt of each game not spoiled by a throttle or a
    transport error (null when every attempt was), with attempt counts."""
    games = game_attempts(attempt_outcomes(log))
    return games.select(*GAME_KEY, "attempts", "spoiled_attempts", "accepted_attempt",
                        F.col("accepted_requests").alias("requests"))


def pending_games(games: DataFrame) -> DataFrame:
    """Games left without an accepted attempt; the smallest per run and season
    is flagged, since nothing at or above it may be published by that run."""
    pending = games.where(F.col("accepted_attempt").isNull())
    w = Window.partitionBy(*RUN_KEY)
    return pending.select(
        *GAME_KEY, "attempts", "last_fetched_at",
        (F.col("game_code") == F.min("game_code").over(w)).alias("first_pending"))


def first_pending(games: DataFrame) -> DataFrame:
    """Smallest pending game code per run and season (absent when none)."""
    return (games.where(F.col("accepted_attempt").isNull())
            .groupBy(*RUN_KEY).agg(F.min("game_code").alias("first_pending_code")))


def throttle_report(games: DataFrame) -> DataFrame:
    """Throttling and transport errors per run and season, with the game
    that needed the most retries."""
    worst = F.min(F.when(F.col("spoiled_attempts") > 0,
                         F.struct((-F.col("spoiled_attempts")).alias("neg"), F.col("game_code"))))
    return (games.groupBy(*RUN_KEY)
            .agg(F.count("game_code").alias("games"),
                 F.sum("spoiled_attempts").alias("spoiled_attempts"),
                 F.sum("throttled").alias("throttled"),
                 F.sum("transport_errors").alias("transport_errors"),
                 F.count(F.when(F.col("accepted_attempt").isNull(), 1)).alias("pending_games"),
                 worst.alias("worst"))
            .select(*RUN_KEY, "games", "spoiled_attempts", "throttled", "transport_errors",
                    "pending_games", F.col("worst.game_code").alias("worst_game"),
                    F.coalesce(-F.col("worst.neg"), F.lit(0)).cast("long")
                    .alias("worst_game_spoiled")))


def accepted_rows(log: DataFrame, games: DataFrame) -> DataFrame:
    """Log rows of accepted attempts (copies not yet removed).

    The semi-join is keyed by attempt, so a game's many spoiled attempts
    spread over tasks instead of meeting in one.
    """
    accepted = (games.where(F.col("accepted_attempt").isNotNull())
                .select(*GAME_KEY, F.col("accepted_attempt").alias("attempt")))
    return log.join(accepted, ATTEMPT_KEY, "left_semi")


def clustered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Cluster rows by ``keys`` (a prefix of the game key) and keep each
    response once; the per-game steps downstream reuse this one exchange."""
    return rows.repartition(*keys).dropDuplicates(ATTEMPT_KEY + ["response_id"])
