"""Players who start together: frequent sets of a team's starters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.scalars import strip_blanks
from courtside.operators.relational import union_batches

GAME = ["season_code", "team_id", "game_id"]
TEAM = ["season_code", "team_id"]


def starting_groups(lines: DataFrame, least_share: float = 0.5, most: int = 5) -> DataFrame:
    """Sets of 2 to ``most`` players who were all starters in at least ``least_share``
    of their team's games of a season (those with any starter).

    A set can only be frequent if its players are.  So players below the share are
    dropped before sets are formed, one size after the other: sets of n players grow
    out of the frequent ones of n - 1 that the same game holds.  Repeated lines
    don't count again; lines without a team are skipped."""
    starters = (lines.where("is_starter = 1 and team_id is not null")
                .select("season_code", strip_blanks("team_id").alias("team_id"), "game_id", "player_id").distinct())
    games = starters.groupBy(*TEAM).agg(F.count_distinct("game_id").alias("team_games"))
    enough = F.col("games") >= F.col("team_games") * F.lit(least_share) - 1e-9

    def frequent(sets: DataFrame) -> DataFrame:
        return sets.groupBy(*TEAM, "players").agg(F.count(F.lit(1)).alias("games")).join(games, TEAM).where(enough)

    sets = starters.select(*GAME, F.array("player_id").alias("players"))
    found = []
    good = frequent(sets)
    for size in range(2, most + 1):
        held = sets.join(good.select(*TEAM, "players"), [*TEAM, "players"], "left_semi")
        # Each set of a game is extended by the game's later frequent players.
        if size == 2:
            single = held.select(*GAME, F.col("players")[0].alias("player"))
        sets = (held.join(single, GAME).where(F.col("player") > F.element_at("players", -1))
                .select(*GAME, F.concat("players", F.array("player")).alias("players")))
        good = frequent(sets)
        found.append(good.withColumn("size", F.lit(size)))
    return union_batches(*found).select(*TEAM, "players", "size", "games", "team_games",
                      (F.col("games") / F.col("team_games")).alias("share"))
