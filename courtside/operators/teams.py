"""Team, coach and referee analytics over the stored game headers.

Each header row gives two sides: team A (scoring ``score_a`` against
``score_b``) and team B.  Team codes and names are compared after removing
surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.rows import distinct_projection
from courtside.functions.scalars import strip_blanks
from courtside.operators.stored import game_teams


SIDE_SOURCES = {
    "team_id": ("team_id_a", "team_id_b"),
    "coach": ("coach_a", "coach_b"),
    "scored": ("score_a", "score_b"),
    "conceded": ("score_b", "score_a"),
    **{f"q{q}": (f"score_quarter_{q}_a", f"score_quarter_{q}_b") for q in range(1, 5)},
}


def _sides(headers: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Two rows per distinct header row, one per side, in one pass: ``keys``
    copied, each of ``fields`` taken from the side's column (team codes and
    coach names trimmed)."""
    raw = sorted({c for f in fields for c in SIDE_SOURCES[f]})
    rows = distinct_projection(headers, keys + raw)

    def side(k: int):
        cols = []
        for f in fields:
            c = F.col(SIDE_SOURCES[f][k])
            cols.append((strip_blanks(c) if f in ("team_id", "coach") else c).alias(f))
        return F.struct(*cols)

    return rows.select(*keys, F.explode(F.array(side(0), side(1))).alias("s")).select(
        *keys, *[F.col(f"s.{f}").alias(f) for f in fields])


def team_standings(headers: DataFrame) -> DataFrame:
    sides = _sides(headers, ["season_code", "phase"], ["team_id", "scored", "conceded"])
    counted = sides.where(F.col("team_id").isNotNull() & F.col("scored").isNotNull()
                          & F.col("conceded").isNotNull())
    return counted.groupBy("season_code", "phase", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("scored") > F.col("conceded"), 1)).alias("wins"),
        F.count(F.when(F.col("scored") < F.col("conceded"), 1)).alias("losses"),
        F.sum("scored").alias("points_for"),
        F.sum("conceded").alias("points_against"))


def head_to_head(headers: DataFrame) -> DataFrame:
    rows = (distinct_projection(headers, ["season_code", "team_id_a", "team_id_b", "score_a",
                                          "score_b"])
            .select("season_code", strip_blanks("team_id_a").alias("a"),
                    strip_blanks("team_id_b").alias("b"), "score_a", "score_b")
            .where(F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("score_a").isNotNull()
                   & F.col("score_b").isNotNull() & (F.col("a") != F.col("b"))))
    a_first = F.col("a") < F.col("b")
    s1 = F.when(a_first, F.col("score_a")).otherwise(F.col("score_b"))
    s2 = F.when(a_first, F.col("score_b")).otherwise(F.col("score_a"))
    return (rows.select("season_code", F.least("a", "b").alias("team_1"),
                        F.greatest("a", "b").alias("team_2"), s1.alias("s1"), s2.alias("s2"))
            .groupBy("season_code", "team_1", "team_2")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count(F.when(F.col("s1") > F.col("s2"), 1)).alias("wins_1"),
                 F.count(F.when(F.col("s2") > F.col("s1"), 1)).alias("wins_2"),
                 F.sum("s1").alias("points_1"), F.sum("s2").alias("points_2")))


COMPARISON_TOTALS = ["defensive_rebounds", "offensive_rebounds", "turnovers_starters",
                     "turnovers_bench", "steals_starters", "steals_bench", "assists_starters",
                     "assists_bench", "points_starters", "points_bench"]


def team_comparison_totals(comparisons: DataFrame, headers: DataFrame) -> DataFrame:
    """Season totals per team of the comparison metrics, with each game's team
    codes taken from its (agreeing) header rows."""
    cols = ["game_id", "season_code"] + [f"{m}_{s}" for m in COMPARISON_TOTALS for s in "ab"]
    comp = distinct_projection(comparisons, cols).join(game_teams(headers), "game_id", "inner")

    def side(s: str):
        return F.struct(F.col(f"team_{s}").alias("team_id"),
                        *[F.col(f"{m}_{s}").alias(m) for m in COMPARISON_TOTALS])

    both = comp.select("season_code", F.explode(F.array(side("a"), side("b"))).alias("x")).select(
        "season_code", "x.*")
    return both.groupBy("season_code", "team_id").agg(
        F.count(F.lit(1)).alias("games"), *[F.sum(m).alias(m) for m in COMPARISON_TOTALS])


def quarter_scoring(headers: DataFrame) -> DataFrame:
    sides = (_sides(headers, ["season_code"], ["team_id", "q1", "q2", "q3", "q4"])
             .where(F.col("team_id").isNotNull()))
    return sides.groupBy("season_code", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.avg(f"q{q}").alias(f"q{q}_average") for q in range(1, 5)])


def referee_workload(headers: DataFrame) -> DataFrame:
    slots = F.array(*[strip_blanks(f"referee_{i}") for i in (1, 2, 3)])
    rows = (headers.select("season_code", "game_id", "date", F.explode(slots).alias("referee"))
            .where(F.col("referee").isNotNull() & (F.col("referee") != "")))
    return rows.groupBy("season_code", "referee").agg(
        F.count_distinct("game_id").alias("games"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def coach_records(headers: DataFrame) -> DataFrame:
    sides = _sides(headers, ["season_code"], ["coach", "team_id", "scored", "conceded"]).where(
        F.col("coach").isNotNull() & F.col("scored").isNotNull() & F.col("conceded").isNotNull())
    return sides.groupBy("season_code", "coach").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("scored") > F.col("conceded"), 1)).alias("wins"),
        F.count(F.when(F.col("scored") < F.col("conceded"), 1)).alias("losses"),
        F.sort_array(F.collect_set("team_id")).alias("teams"))


def pregame_features(headers: DataFrame) -> DataFrame:
    """Each side's record before each game, from games of earlier days only.

    Results are summed per team, opponent and day first, so the windows run over
    the days of a season however many games a day holds.
    """
    key = ["season_code", "date", "team_id", "opponent_id"]
    rows = distinct_projection(headers, ["season_code", "game_id", "date", "team_id_a", "team_id_b",
                                         "score_a", "score_b"])
    a, b = strip_blanks("team_id_a"), strip_blanks("team_id_b")
    margin = F.col("score_a") - F.col("score_b")
    sides = (rows.where(F.col("date").isNotNull() & (a != b))
             .select("season_code", "game_id", "date", F.explode(F.array(
                 F.struct(a.alias("team_id"), b.alias("opponent_id"), margin.alias("margin")),
                 F.struct(b.alias("team_id"), a.alias("opponent_id"), (-margin).alias("margin")))).alias("s"))
             .select("season_code", "game_id", "date", "s.*"))

    met = sides.groupBy(*key).agg(
        F.count("margin").alias("games"), F.count(F.when(F.col("margin") > 0, 1)).alias("wins"),
        F.coalesce(F.sum("margin"), F.lit(0)).alias("margin"))
    days = met.groupBy("season_code", "team_id", "date").agg(
        *[F.sum(c).alias(c) for c in ("games", "wins", "margin")])

    day = F.unix_date("date")
    by_pair = Window.partitionBy("season_code", "team_id", "opponent_id").orderBy(day)
    by_team = Window.partitionBy("season_code", "team_id").orderBy(day)
    earlier, month = by_team.rangeBetween(Window.unboundedPreceding, -1), by_team.rangeBetween(-30, -1)
    meetings = by_pair.rangeBetween(Window.unboundedPreceding, -1)

    def total(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    def mean_margin(window) -> Column:
        return F.try_divide(F.sum("margin").over(window), F.sum("games").over(window)).cast("double")

    last = F.max(F.when(F.col("games") > 0, F.col("date"))).over(earlier)
    records = days.select(
        "season_code", "team_id", "date", total("games", earlier).alias("games_before"),
        total("wins", earlier).alias("wins_before"), mean_margin(earlier).alias("margin_before"),
        mean_margin(month).alias("margin_30_days"), F.datediff("date", last).alias("rest_days"))
    pairs = met.select(*key, total("games", meetings).alias("meetings_before"),
                       total("wins", meetings).alias("meeting_wins_before"))
    return (sides.select("season_code", "game_id", "date", "team_id", "opponent_id").distinct()
            .join(pairs, key).join(records, ["season_code", "team_id", "date"])
            .select("season_code", "game_id", "date", "team_id", "opponent_id", "games_before",
                    "wins_before", "margin_before", "margin_30_days", "rest_days",
                    "meetings_before", "meeting_wins_before"))


EFFICIENCY_SUMS = ["points", "two_points_made", "two_points_attempted", "three_points_made",
                   "three_points_attempted", "free_throws_made", "free_throws_attempted",
                   "offensive_rebounds", "defensive_rebounds", "turnovers"]


def team_efficiency(lines: DataFrame) -> DataFrame:
    """Ratings per 100 possessions and shares of shots, turnovers and rebounds per
    team and season, over games whose lines name exactly two teams."""
    rows = distinct_projection(lines, ["season_code", "game_id", "team_id", *EFFICIENCY_SUMS])
    sums = (rows.withColumn("team_id", strip_blanks("team_id")).where(F.col("team_id").isNotNull())
            .groupBy("season_code", "game_id", "team_id")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in EFFICIENCY_SUMS]))
    game = Window.partitionBy("season_code", "game_id")
    both = sums.select("*", F.count(F.lit(1)).over(game).alias("teams"),
                       *[(F.sum(c).over(game) - F.col(c)).alias(f"other_{c}") for c in EFFICIENCY_SUMS])
    season = both.where("teams = 2").groupBy("season_code", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(p + c).alias(p + c) for c in EFFICIENCY_SUMS for p in ("", "other_")])

    def shots(p: str = "") -> Column:
        return F.col(f"{p}two_points_attempted") + F.col(f"{p}three_points_attempted")

    def possessions(p: str = "") -> Column:
        return (shots(p) - F.col(f"{p}offensive_rebounds") + F.col(f"{p}turnovers")
                + F.lit(0.44) * F.col(f"{p}free_throws_attempted"))

    def ratio(top: Column, bottom: Column) -> Column:
        return F.when(bottom > 0, top.cast("double") / bottom)

    return season.select(
        "season_code", "team_id", "games", possessions().alias("possessions"),
        ratio(100 * F.col("points"), possessions()).alias("offensive_rating"),
        ratio(100 * F.col("other_points"), possessions("other_")).alias("defensive_rating"),
        ratio(F.col("two_points_made") + 1.5 * F.col("three_points_made"), shots()).alias("effective_shooting"),
        ratio(F.col("turnovers"), possessions()).alias("turnover_rate"),
        ratio(F.col("offensive_rebounds"), F.col("offensive_rebounds") + F.col("other_defensive_rebounds"))
        .alias("offensive_rebound_rate"),
        ratio(F.col("free_throws_made"), shots()).alias("free_throw_rate"))
