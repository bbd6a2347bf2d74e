"""Player analytics over the stored player lines.

Identical lines count once; lines differing in any column each count.  The
de-duplication carries only the columns a job needs (see
:func:`courtside.functions.rows.distinct_projection`).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.rows import distinct_projection
from courtside.functions.scalars import (REGULAR_SEASON, game_code_of, minutes_to_seconds,
                                         strip_blanks)
from courtside.operators.season_stats import season_averages
from courtside.session import ship_package


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Trim, drop accents (canonical decomposition without combining marks)
    and upper-case a name."""
    def fold(s):
        if s is None:
            return None
        decomposed = unicodedata.normalize("NFD", s.strip())
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).upper()
    return names.map(fold)


def player_names(lines: DataFrame) -> DataFrame:
    """One display name per player and how many spellings the lines hold."""
    ship_package(lines.sparkSession)
    rows = lines.select("player_id", "season_code", "game_id", "player")
    code = F.coalesce(game_code_of("game_id"), F.lit(2**62))
    named = F.col("player").isNotNull()
    first = F.min(F.when(named, F.struct(F.col("season_code").alias("s"), code.alias("c"),
                                         F.col("player").alias("p"))))["p"]
    names = rows.groupBy("player_id").agg(first.alias("player"))
    spellings = (rows.where(named).select("player_id", "player").distinct()
                 .withColumn("folded", fold_name("player"))
                 .groupBy("player_id")
                 .agg(F.count(F.lit(1)).alias("spellings"),
                      F.count_distinct("folded").alias("folded_spellings")))
    return (names.join(spellings, "player_id", "left")
            .select("player_id", "player",
                    F.coalesce("spellings", F.lit(0)).cast("long").alias("spellings"),
                    F.coalesce("folded_spellings", F.lit(0)).cast("long")
                    .alias("folded_spellings")))


def player_career_totals(lines: DataFrame) -> DataFrame:
    rows = distinct_projection(lines, ["player_id", "season_code", "game_id", "is_playing",
                                       "points", "total_rebounds", "assists"])
    zero = F.lit(0).cast("long")
    return rows.groupBy("player_id").agg(
        F.count_distinct("season_code").alias("seasons"),
        F.count_distinct(F.when(F.col("is_playing") == 1, F.col("game_id"))).alias("games_played"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("points"), zero).alias("points"),
        F.coalesce(F.sum("total_rebounds"), zero).alias("total_rebounds"),
        F.coalesce(F.sum("assists"), zero).alias("assists"),
        F.min("season_code").alias("first_season"),
        F.max("season_code").alias("last_season"))


def season_leaders(lines: DataFrame, min_games: int = 5, top: int = 10) -> DataFrame:
    """Top regular-season scorers per season by points average among players
    with at least ``min_games`` games played."""
    averages = season_averages(lines).select("player_id", "season_code", "player",
                                             "points_average")
    regular = distinct_projection(lines.where(F.col("phase") == REGULAR_SEASON),
                                  ["player_id", "season_code", "game_id", "is_playing"])
    games = (regular.where(F.col("is_playing") == 1)
             .groupBy("player_id", "season_code")
             .agg(F.count_distinct("game_id").alias("games")))
    eligible = averages.join(games, ["player_id", "season_code"]).where(
        F.col("games") >= min_games)
    w = Window.partitionBy("season_code").orderBy(F.desc_nulls_last("points_average"),
                                                  F.asc("player_id"))
    return (eligible.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("season_code", "rank", "player_id", "player", "points_average", "games"))


def header_dates(headers: DataFrame) -> DataFrame:
    """The date of each game id when all its non-null header dates agree."""
    return (headers.groupBy("game_id")
            .agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
            .select("game_id", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("date")))


def player_game_log(lines: DataFrame, headers: DataFrame) -> DataFrame:
    rows = distinct_projection(lines, ["game_player_id", "player_id", "game_id", "season_code",
                                       "minutes", "points", "team_id"])
    return (rows.join(header_dates(headers), "game_id", "left")
            .select("game_player_id", "player_id", "game_id", "season_code",
                    game_code_of("game_id").alias("game_code"), "date",
                    minutes_to_seconds("minutes").alias("seconds"), "points", "team_id"))


def minutes_played(lines: DataFrame) -> DataFrame:
    rows = (distinct_projection(lines, ["player_id", "season_code", "minutes"])
            .withColumn("seconds", minutes_to_seconds("minutes")))
    timed = F.col("seconds").isNotNull()
    return (rows.groupBy("player_id", "season_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("seconds").alias("timed_lines"),
                 F.coalesce(F.sum("seconds"), F.lit(0).cast("long")).alias("total_seconds"),
                 F.count(F.when(F.col("minutes").isNotNull() & ~timed, 1)).alias("unreadable"))
            .select("player_id", "season_code", "lines", "timed_lines", "total_seconds",
                    F.when(F.col("timed_lines") > 0,
                           F.col("total_seconds") / F.col("timed_lines")).alias("average_seconds"),
                    "unreadable"))


DOUBLE_DOUBLE_STATS = ["points", "total_rebounds", "assists", "steals", "blocks_favour"]


def double_doubles(lines: DataFrame) -> DataFrame:
    rows = distinct_projection(lines, ["player_id", "season_code"] + DOUBLE_DOUBLE_STATS)
    tens = sum(F.coalesce((F.col(c) >= 10).cast("int"), F.lit(0)) for c in DOUBLE_DOUBLE_STATS)
    return (rows.withColumn("tens", tens).groupBy("player_id", "season_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("tens") >= 2, 1)).alias("double_doubles"),
                 F.count(F.when(F.col("tens") >= 3, 1)).alias("triple_doubles")))


def player_rolling_form(lines: DataFrame, span: int = 5) -> DataFrame:
    """Rolling mean of points over each line and up to ``span - 1`` earlier
    lines of the same player and season, in game-code order."""
    rows = (lines.where((F.col("is_playing") == 1) & F.col("points").isNotNull()).distinct()
            .withColumn("game_code", game_code_of("game_id")))
    rest = [c for c in lines.columns if c not in ("player_id", "season_code", "points")]
    order = [F.asc_nulls_last("game_code"), F.asc("points")] + [F.asc(c) for c in rest]
    w = Window.partitionBy("player_id", "season_code").orderBy(*order)
    return rows.select(
        "player_id", "season_code", "game_player_id", "game_code", "points",
        F.row_number().over(w).cast("long").alias("games_so_far"),
        F.avg("points").over(w.rowsBetween(-(span - 1), 0)).alias("rolling_points"))


SHOTS = [("two_points", "two_points_percentage"), ("three_points", "three_points_percentage"),
         ("free_throws", "free_throw_percentage")]


def shooting_totals(lines: DataFrame) -> DataFrame:
    """Made and attempted shots per player, season and phase; accuracy as a
    ratio of totals."""
    cols = ["player_id", "season_code", "phase"]
    for shot, _ in SHOTS:
        cols += [f"{shot}_made", f"{shot}_attempted"]
    rows = distinct_projection(lines, cols)
    aggs = []
    for shot, _ in SHOTS:
        both = F.col(f"{shot}_made").isNotNull() & F.col(f"{shot}_attempted").isNotNull()
        aggs += [F.coalesce(F.sum(F.when(both, F.col(f"{shot}_made"))), F.lit(0).cast("long"))
                 .alias(f"{shot}_made"),
                 F.coalesce(F.sum(F.when(both, F.col(f"{shot}_attempted"))), F.lit(0).cast("long"))
                 .alias(f"{shot}_attempted")]
    g = rows.groupBy("player_id", "season_code", "phase").agg(*aggs)
    out = ["player_id", "season_code", "phase"]
    for shot, pct in SHOTS:
        made, att = F.col(f"{shot}_made"), F.col(f"{shot}_attempted")
        out += [made, att, F.when(att != 0, made / att).alias(pct)]
    return g.select(*out)


def transferred_players(lines: DataFrame) -> DataFrame:
    """Players with lines for two or more teams in a season, per team."""
    rows = (distinct_projection(lines, ["player_id", "season_code", "team_id", "game_id"])
            .withColumn("team_id", strip_blanks("team_id"))
            .where(F.col("team_id").isNotNull())
            .withColumn("game_code", game_code_of("game_id")))
    per_team = rows.groupBy("player_id", "season_code", "team_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("game_code").alias("first_game_code"),
        F.max("game_code").alias("last_game_code"))
    w = Window.partitionBy("player_id", "season_code")
    return (per_team.withColumn("teams", F.count(F.lit(1)).over(w))
            .where(F.col("teams") >= 2).drop("teams"))
