"""Checks and maintenance of the three stored tables.

Game codes are read from game ids (the integer after the first ``_``) and
compared as numbers, so ``E2025_1000`` is later than ``E2025_999``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.rows import distinct_projection
from courtside.functions.scalars import (game_code_of, season_of_date, season_prefix,
                                         request_url, strip_blanks)

BIG_CODE = 2**62


def stored_codes(headers: DataFrame) -> DataFrame:
    """Distinct (season_code, game_code, game_id) of usable header rows."""
    return (headers.select("season_code", "game_id",
                           game_code_of("game_id").alias("game_code"))
            .where(F.col("game_code").isNotNull()).distinct())


def latest_stored_game(headers: DataFrame) -> DataFrame:
    """Greatest numeric game code per season, with the smallest game id
    spelling that carries it."""
    per_code = (stored_codes(headers).groupBy("season_code", "game_code")
                .agg(F.min("game_id").alias("game_id")))
    best = F.max(F.struct("game_code", (-F.col("game_code")).alias("neg"), "game_id"))
    return (per_code.groupBy("season_code").agg(best.alias("b"))
            .select("season_code", F.col("b.game_id").alias("game_id"),
                    F.col("b.game_code").alias("game_code")))


def resume_points(spark: SparkSession, headers: DataFrame, seasons: list[str] | None = None,
                  start: int | None = None) -> DataFrame:
    """Game code a new run starts from, per season: an explicit start, else
    one past the latest stored code, else 1."""
    last = (stored_codes(headers).groupBy("season_code")
            .agg(F.max("game_code").alias("last_game_code")))
    if seasons is None:
        base = headers.select("season_code").distinct()
    else:
        base = spark.createDataFrame([(s,) for s in seasons], "season_code string")
    start_col = F.lit(start).cast("long") if start is not None else F.lit(None).cast("long")
    return (base.join(last, "season_code", "left")
            .select("season_code", "last_game_code",
                    F.coalesce(start_col, F.col("last_game_code") + 1, F.lit(1).cast("long"))
                    .alias("start_code")))


def missing_game_codes(headers: DataFrame) -> DataFrame:
    """Runs of codes in 1..greatest stored code with no stored header."""
    codes = (stored_codes(headers).where(F.col("game_code") >= 1)
             .select("season_code", "game_code").distinct())
    w = Window.partitionBy("season_code").orderBy("game_code")
    prev = F.coalesce(F.lag("game_code").over(w), F.lit(0))
    gaps = codes.select("season_code", (prev + 1).alias("gap_start"),
                        (F.col("game_code") - 1).alias("gap_end"))
    return (gaps.where(F.col("gap_end") >= F.col("gap_start"))
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def orphan_games(headers: DataFrame, comparisons: DataFrame, lines: DataFrame) -> DataFrame:
    """Games present in some but not all of the three stored tables."""
    marks = (headers.select("game_id", F.lit(1).alias("h"), F.lit(0).alias("c"), F.lit(0).alias("l"))
             .unionByName(comparisons.select("game_id", F.lit(0).alias("h"), F.lit(1).alias("c"),
                                             F.lit(0).alias("l")))
             .unionByName(lines.select("game_id", F.lit(0).alias("h"), F.lit(0).alias("c"),
                                       F.lit(1).alias("l"))))
    per_game = marks.groupBy("game_id").agg(F.max("h").alias("h"), F.max("c").alias("c"),
                                            F.max("l").alias("l"))
    return (per_game.where((F.col("h") + F.col("c") + F.col("l")) < 3)
            .select("game_id", season_prefix("game_id").alias("season_code"),
                    (F.col("h") == 1).alias("in_headers"), (F.col("c") == 1).alias("in_comparisons"),
                    (F.col("l") == 1).alias("in_lines")))


def repair_requests(spark: SparkSession, responses: DataFrame, headers: DataFrame,
                    comparisons: DataFrame, lines: DataFrame,
                    base: str = "https://stats.example.invalid/api") -> DataFrame:
    """Three requests for each known game that a stored table lacks and that a
    resuming run, which starts after the latest stored header, never fetches."""
    tables = {"game_headers": headers, "team_comparisons": comparisons, "box_score_lines": lines}
    known = responses.select("season_code", "game_code", F.lit("").alias("held"))
    for name, table in tables.items():
        known = known.union(table.select("season_code", game_code_of("game_id"), F.lit(name)))
    held = [F.max((F.col("held") == name).cast("int")).alias(name) for name in tables]
    games = known.where("game_code is not null").groupBy("season_code", "game_code").agg(*held)
    missing = F.array_compact(F.array(*[F.when(F.col(name) == 0, F.lit(name)) for name in tables]))
    apis = F.array(*[F.lit(api) for api in ("Header", "Boxscore", "Comparison")])
    return (games.join(resume_points(spark, headers).select("season_code", "start_code"), "season_code")
            .withColumn("missing_tables", missing)
            .where((F.col("game_code") < F.col("start_code")) & (F.size("missing_tables") > 0))
            .select("season_code", "game_code", F.posexplode(apis).alias("k", "api"), "missing_tables")
            .select("season_code", "game_code", "api", (F.col("k") + 1).alias("request_order"),
                    request_url(F.lit(base), "api", "game_code", "season_code").alias("url"),
                    "missing_tables"))


def season_code_check(headers: DataFrame) -> DataFrame:
    """Stored games whose date falls in another season than their code."""
    rows = headers.select("game_id", "date", "season_code").distinct()
    derived = season_of_date("date")
    return (rows.where(F.col("date").isNotNull())
            .select("game_id", "date", "season_code", derived.alias("derived_season"))
            .where(F.col("derived_season") != F.col("season_code")))


def conflicting_lines(lines: DataFrame) -> DataFrame:
    """Player lines stored in several differing versions, with the columns
    whose values are not all equal (a null differs from any value)."""
    rows = lines.distinct()
    cols = [c for c in rows.columns if c != "game_player_id"]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"),
                 F.count(c).alias(f"{c}__n")]
    g = rows.groupBy("game_player_id").agg(*aggs).where(F.col("versions") >= 2)
    differs = []
    for c in cols:
        n = F.col(f"{c}__n")
        d = (F.col(f"{c}__lo") != F.col(f"{c}__hi")) | ((n > 0) & (n < F.col("versions")))
        differs.append(F.when(F.coalesce(d, F.lit(False)), F.lit(c)))
    # Key column included for table order; it never differs within a group.
    return g.select("game_player_id", "versions",
                    F.array_compact(F.array(*differs)).alias("differing_columns"))


def rebound_total_mismatch(lines: DataFrame) -> DataFrame:
    """Distinct lines whose total rebounds are not offensive plus defensive,
    or where some but not all three values are null."""
    cols = ["game_player_id", "season_code", "offensive_rebounds", "defensive_rebounds",
            "total_rebounds"]
    rows = distinct_projection(lines, cols)
    o, d, t = (F.col("offensive_rebounds"), F.col("defensive_rebounds"), F.col("total_rebounds"))
    nulls = o.isNull().cast("int") + d.isNull().cast("int") + t.isNull().cast("int")
    mismatch = F.when(nulls == 0, t != o + d).otherwise((nulls >= 1) & (nulls <= 2))
    return (rows.where(mismatch)
            .select(*cols, (t - o - d).alias("gap")))


def _team_lines(lines: DataFrame) -> DataFrame:
    """Per game and trimmed team code of the distinct lines: line count,
    points, and starters' and bench points (a null starter flag is bench)."""
    rows = distinct_projection(lines, ["game_id", "team_id", "points", "is_starter"])
    starter = F.coalesce(F.col("is_starter") == 1, F.lit(False))
    return (rows.groupBy("game_id", strip_blanks("team_id").alias("team"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("points").alias("pts"),
                 F.sum(F.when(starter, F.col("points"))).alias("st"),
                 F.sum(F.when(~starter, F.col("points"))).alias("bn")))


def box_vs_header_scores(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each stored game's score against the sum of its player points."""
    games = (headers.select("game_id", "team_id_a", "team_id_b", "score_a", "score_b").distinct()
             .withColumn("ta", strip_blanks("team_id_a")).withColumn("tb", strip_blanks("team_id_b")))
    key = ["game_id", "team_id_a", "team_id_b", "score_a", "score_b"]
    j = games.join(_team_lines(lines), "game_id", "left")
    per_game = j.groupBy(*key).agg(
        F.sum(F.when(F.col("team") == F.col("ta"), F.col("pts"))).alias("points_a"),
        F.sum(F.when(F.col("team") == F.col("tb"), F.col("pts"))).alias("points_b"),
        F.sum("n").alias("lines"))
    pa = F.coalesce(F.col("points_a"), F.lit(0)).cast("long")
    pb = F.coalesce(F.col("points_b"), F.lit(0)).cast("long")
    known = (F.col("score_a").isNotNull() & F.col("score_b").isNotNull()
             & F.col("team_id_a").isNotNull() & F.col("team_id_b").isNotNull())
    matches = F.when(known, (F.col("score_a") == pa) & (F.col("score_b") == pb))
    return per_game.select(*key, pa.alias("points_a"), pb.alias("points_b"),
                           F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                           matches.alias("matches"))


def game_teams(headers: DataFrame) -> DataFrame:
    """Trimmed team codes of each game whose header rows agree on both and
    name both; other games are left out."""
    pairs = headers.select("game_id", strip_blanks("team_id_a").alias("team_a"),
                           strip_blanks("team_id_b").alias("team_b")).distinct()
    agg = pairs.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("team_a").alias("team_a"),
        F.first("team_b").alias("team_b"),
        F.max((F.col("team_a").isNull() | F.col("team_b").isNull()).cast("int")).alias("nulls"))
    return agg.where((F.col("n") == 1) & (F.col("nulls") == 0)).select("game_id", "team_a", "team_b")


def comparison_vs_box_points(comparisons: DataFrame, lines: DataFrame,
                             headers: DataFrame) -> DataFrame:
    """Starters and bench points of each comparison against the player lines."""
    comp_cols = ["points_starters_a", "points_bench_a", "points_starters_b", "points_bench_b"]
    comp = comparisons.select("game_id", *comp_cols).distinct().join(game_teams(headers), "game_id")
    j = comp.join(_team_lines(lines), "game_id", "left")
    is_a, is_b = F.col("team") == F.col("team_a"), F.col("team") == F.col("team_b")
    per_row = j.groupBy("game_id", *comp_cols).agg(
        F.sum(F.when(is_a, F.col("st"))).alias("line_starters_a"),
        F.sum(F.when(is_a, F.col("bn"))).alias("line_bench_a"),
        F.sum(F.when(is_b, F.col("st"))).alias("line_starters_b"),
        F.sum(F.when(is_b, F.col("bn"))).alias("line_bench_b"))
    line_cols = ["line_starters_a", "line_bench_a", "line_starters_b", "line_bench_b"]
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in line_cols}
    all_known = F.lit(True)
    eq = F.lit(True)
    for cc, lc in zip(comp_cols, line_cols):
        all_known = all_known & F.col(cc).isNotNull()
        eq = eq & (F.col(cc) == filled[lc])
    return per_row.select("game_id", *comp_cols, *[filled[c].alias(c) for c in line_cols],
                          F.when(all_known, eq).alias("matches"))
