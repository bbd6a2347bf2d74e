"""Validating and flattening the three endpoint payloads.

Each function returns Column expressions over a parsed body (``v``, a VARIANT)
and the values of its top-level object (``obj``, a struct of texts), so one
projection decodes a response once and every rule reads the decoded form.

Header: valid when it is an object whose ``Round`` is an integer (or a string
of digits), whose ``Date`` is a string of at least three ``/`` parts and whose
``Phase`` is a string.

Comparison: any JSON object, ``{}`` included.

Box score: at least two ``ByQuarter`` entries carrying ``Team`` and a
``Stats`` array.  Players are read block by block in document order; a block
without ``Team`` or without players, or a player lacking a key or with a null
``Player_ID``/``IsStarter``/``IsPlaying``, is an error.  Players before the
first error are kept, later ones dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.payload import (OBJECT, field, flag, has_key, variant_as)
from courtside.functions.scalars import (compact_date, integer_text, matchup, phase_label,
                                         played_minutes, strip_blanks)
from courtside.schemas import (COMPARISON_FIELDS, EXTRA_TIME_COLUMNS, HEADER_FIELDS,
                               PLAYER_REQUIRED_KEYS, PLAYER_STAT_FIELDS)

PLAYERS = f"array<{OBJECT}>"


def _texts(keys: list[str]) -> str:
    """Type of an object's values as text, each found by its place: they are read in one pass,
    while a map is searched for every value."""
    return f"struct<{','.join(f'{key}:string' for key in dict.fromkeys(keys))}>"


HEADER = _texts(["Round", "Date", "Phase", "CodeTeamA", "CodeTeamB"] + [key for _, key, _ in HEADER_FIELDS])
COMPARISON = _texts([key for _, key in COMPARISON_FIELDS])
PLAYER = _texts(PLAYER_REQUIRED_KEYS)


def _is_json_string(v: Column, key: str) -> Column:
    leaf = variant_as(v, f"$.{key}", "variant")
    return F.coalesce(F.schema_of_variant(leaf) == "STRING", F.lit(False))


# ---------------------------------------------------------------- header

def header_round(obj: Column) -> Column:
    return integer_text(obj["Round"])


def header_valid(v: Column, obj: Column) -> Column:
    return (obj.isNotNull()
            & header_round(obj).isNotNull()
            & _is_json_string(v, "Date") & compact_date(obj["Date"]).isNotNull()
            & _is_json_string(v, "Phase"))


def header_label(obj: Column) -> Column:
    """Phase label before upper-casing, e.g. ``RegularSeason``."""
    return phase_label(obj["Phase"])


def header_date(obj: Column) -> Column:
    """``dd/MM/yyyy`` as a date; null when not a calendar date."""
    raw = obj["Date"]
    parts = F.split(raw, "/", -1)
    iso = F.concat_ws("-", F.get(parts, 2), F.get(parts, 1), F.get(parts, 0))
    return F.when(F.size(parts) == 3, F.try_to_date(iso, "yyyy-M-d"))


def header_columns(obj: Column) -> list[Column]:
    """Stored header columns after game_id, game, date, round, phase, season."""
    cols = []
    for name, key, kind in HEADER_FIELDS:
        value = integer_text(obj[key]) if kind == "long" else obj[key]
        cols.append(value.alias(name))
    cols += [F.lit(None).cast("long").alias(name) for name in EXTRA_TIME_COLUMNS]
    return cols


def header_game(obj: Column) -> Column:
    return matchup(obj["CodeTeamA"], obj["CodeTeamB"])


# ------------------------------------------------------------ comparison

def comparison_columns(obj: Column) -> list[Column]:
    return [integer_text(obj[key]).alias(name) for name, key in COMPARISON_FIELDS]


# ------------------------------------------------------------- box score

def _player_error(p: Column) -> Column:
    """First problem of one player object in reading order, else null."""
    others = F.array(*[F.lit(k) for k in PLAYER_REQUIRED_KEYS])
    missing_any = F.coalesce(F.size(F.array_except(others, F.map_keys(p))) > 0, F.lit(True))
    return (F.when(~has_key(p, "Player_ID"), "missing_key")
            .when(field(p, "Player_ID").isNull(), "null_required")
            .when(~has_key(p, "Team"), "missing_key")
            .when(~has_key(p, "IsStarter"), "missing_key")
            .when(field(p, "IsStarter").isNull(), "null_required")
            .when(~has_key(p, "IsPlaying"), "missing_key")
            .when(field(p, "IsPlaying").isNull(), "null_required")
            .when(missing_any, "missing_key"))


def _incomplete(players: Column) -> Column:
    """Whether some player lacks a required value: its key is absent or its value null."""
    return F.exists(players, lambda p: F.greatest(*[p[k].isNull() for k in PLAYER_REQUIRED_KEYS]))


def with_box_analysis(df: DataFrame, v: str = "v", is_object: str = "is_object",
                      is_box: Column | None = None) -> DataFrame:
    """Add struct column ``box`` reading a box score: the ``game`` label, the
    ``listed`` players, the ``kept`` player objects and the first ``error``
    (null when none).  Only rows where ``is_box`` holds are read.

    The reading is staged over successive projections so every array is
    built once per response: blocks, then per-block checks, then the cut.
    """
    is_box = F.lit(True) if is_box is None else is_box
    vc = F.col(v)
    staged = df.withColumn("_bx_on", is_box & vc.isNotNull())
    on = F.col("_bx_on")
    staged = staged.withColumn("_bx_q", F.when(on, variant_as(vc, "$.ByQuarter", PLAYERS))) \
                   .withColumn("_bx_s", F.when(
                       on, F.coalesce(variant_as(vc, "$.Stats", "array<variant>"), F.when(
                           # An empty object lists no teams, as an empty array does.
                           F.schema_of_variant(variant_as(vc, "$.Stats", "variant")) == "OBJECT<>",
                           F.array().cast("array<variant>")))))
    staged = staged.withColumn("_bx_b", F.transform("_bx_s", lambda b: F.struct(
        variant_as(b, "$.Team", "variant").isNotNull().alias("team"),
        variant_as(b, "$.PlayersStats", f"array<{PLAYER}>").alias("ps"),
        b.alias("v"))))
    # Only blocks with a value missing are read again, by key, to tell absent keys from nulls.
    staged = staged.withColumn("_bx_c", F.transform("_bx_b", lambda b: F.struct(
        (~b["team"] | b["ps"].isNull() | F.coalesce(F.size(b["ps"]) == 0, F.lit(True))).alias("bad"),
        F.when(_incomplete(b["ps"]), F.transform(variant_as(b["v"], "$.PlayersStats", PLAYERS), _player_error))
        .otherwise(F.array().cast("array<string>")).alias("errors"))))
    # Players kept in each block before its first problem; -1 = no problem.
    staged = staged.withColumn("_bx_cut", F.transform("_bx_c", lambda c: F.when(
        c["bad"], F.lit(0)).otherwise(
        F.array_position(F.transform(c["errors"], lambda e: e.isNotNull()), True).cast("int") - 1)))
    staged = staged.withColumn("_bx_eb", F.array_position(
        F.transform("_bx_cut", lambda c: c >= 0), True).cast("int"))
    quarters, stats, blocks = F.col("_bx_q"), F.col("_bx_s"), F.col("_bx_b")
    checks, cut, err_block = F.col("_bx_c"), F.col("_bx_cut"), F.col("_bx_eb")
    few_quarters = (quarters.isNull() | (F.size(quarters) < 2)
                    | ~has_key(F.get(quarters, 0), "Team") | ~has_key(F.get(quarters, 1), "Team"))
    empty = F.array().cast(f"array<{PLAYER}>")
    kept = F.flatten(F.transform(blocks, lambda b, i: (
        F.when((err_block == 0) | (i + 1 < err_block), b["ps"])
        .when((i + 1 == err_block) & ~F.get(checks, i)["bad"],
              F.slice(b["ps"], F.lit(1), F.get(cut, i)))
        .otherwise(empty))))
    bad_pos = err_block - 1
    bad_check = F.get(checks, bad_pos)
    first_error = F.when(bad_check["bad"], F.lit("bad_block")).otherwise(
        F.get(bad_check["errors"], F.get(cut, bad_pos)))
    error = (F.when(~F.col(is_object), F.lit("not_object"))
             .when(few_quarters, F.lit("few_quarters"))
             .when(stats.isNull(), F.lit("no_stats"))
             .when(err_block > 0, first_error))
    listed = F.aggregate(F.transform(blocks, lambda b: F.coalesce(F.size(b["ps"]), F.lit(0))),
                         F.lit(0), lambda acc, n: acc + n)
    usable = F.col(is_object) & ~few_quarters & stats.isNotNull()
    game = matchup(field(F.get(quarters, 0), "Team"), field(F.get(quarters, 1), "Team"))
    box = F.when(on, F.struct(
        game.alias("game"),
        F.when(stats.isNotNull(), listed).otherwise(0).cast("long").alias("listed"),
        F.when(usable, kept).otherwise(empty).alias("kept"),
        error.alias("error")))
    return staged.withColumn("box", box).drop("_bx_on", "_bx_q", "_bx_s", "_bx_b", "_bx_c",
                                              "_bx_cut", "_bx_eb")


def player_columns(p: Column) -> list[Column]:
    """Stored player-line columns read from one kept player."""
    return ([strip_blanks(p["Player_ID"]).alias("player_id"),
             flag(p["IsStarter"]).alias("is_starter"),
             flag(p["IsPlaying"]).alias("is_playing"),
             p["Team"].alias("team_id"),
             p["Dorsal"].alias("dorsal"),
             p["Player"].alias("player"),
             played_minutes(p["Minutes"]).alias("minutes")]
            + [integer_text(p[key]).alias(name) for name, key in PLAYER_STAT_FIELDS])
