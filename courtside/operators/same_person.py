"""Player ids that probably belong to one person, by nearly equal names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.components import connected_components
from courtside.operators.players import fold_name, player_names


def near_names(names: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs (a, b) of different names at most ``edits`` single-character changes apart.

    ``names`` has one distinct column ``name``.  A name is cut into ``edits + 1`` parts;
    so few changes leave one of them whole, at most ``edits`` places from where it
    was.  So names meet by a part and its place, and only such pairs are measured."""
    parts, length = edits + 1, F.length("name")
    numbers = F.sequence(F.lit(0), F.lit(parts - 1))

    def begin(i, size):
        return F.floor(i * size / parts).cast("int")

    cut = names.select(F.col("name").alias("a"), length.alias("size"), F.explode(numbers).alias("part"))
    start, end = begin(F.col("part"), F.col("size")), begin(F.col("part") + 1, F.col("size"))
    cut = cut.select("a", "size", "part", F.substring("a", start + 1, end - start).alias("piece"))
    # The other name is as long or longer; it is read at every place where the part may lie.
    read = names.select(F.col("name").alias("b"), length.alias("own"), F.explode(
        F.sequence(F.greatest(length - edits, F.lit(0)), length)).alias("size"))
    read = read.select("b", "own", "size", F.explode(numbers).alias("part"))
    start, end = begin(F.col("part"), F.col("size")), begin(F.col("part") + 1, F.col("size"))
    read = read.select("b", "size", "part", (end - start).alias("width"), F.explode(F.sequence(
        F.greatest(start - edits, F.lit(0)), F.least(start + edits, F.col("own") - end + start))).alias("at"))
    read = read.select("b", "size", "part", F.substring("b", F.col("at") + 1, F.col("width")).alias("piece")).distinct()
    near = F.levenshtein("a", "b", edits)
    return (cut.join(read, ["size", "part", "piece"]).where((F.col("a") != F.col("b")) & (near >= 0))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def duplicate_players(lines: DataFrame, edits: int = 2) -> DataFrame:
    """Players in groups of two or more ids that are linked, directly or through others.

    Ids are linked if their names, without accents and case, are at most ``edits``
    changes apart and no game has lines of both.  Ids without a name are skipped."""
    players = (player_names(lines).select("player_id", "player", fold_name("player").alias("name"))
               .where("name != ''").persist())
    names = players.select("name").distinct()
    near = near_names(names, edits).union(names.select("name", "name"))
    one = players.select(F.col("name").alias("a"), F.col("player_id").alias("left"))
    two = players.select(F.col("name").alias("b"), F.col("player_id").alias("right"))
    pairs = (near.join(one, "a").join(two, "b").where(F.col("left") != F.col("right"))
             .select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).distinct())
    games = lines.select("player_id", "game_id").distinct()
    together = (pairs.join(games.withColumnRenamed("player_id", "left"), "left")
                .join(games.withColumnRenamed("player_id", "right"), ["right", "game_id"]).select("left", "right"))
    groups = connected_components(pairs.join(together, ["left", "right"], "left_anti"), "left", "right")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, "component").join(players, F.col("node") == F.col("player_id"))
            .select("player_id", "player", F.col("component").alias("group_id"), "group_size"))
