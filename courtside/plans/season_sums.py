"""Season averages kept by change: stored sums that take lines in and out.

Recomputing the averages reads all lines of a season.  Here each change, a set of
distinct lines that come or go, is stored as the few sums it adds to its
players.  Writing a change reads nothing, and a player's averages read only that
player's bucket of sums.  The display name follows from counts of the names a
player's games carry, so taking lines out restores an earlier name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.scalars import game_code_of
from courtside.operators.relational import in_phase
from courtside.operators.season_stats import SEASON_KEY, averages_of, season_sums
from courtside.sources.store import TableStore

PLACE = ["bucket", "change"]


class SeasonSums:
    """Sums below the store's root.

    A change has a name of its own.  Applying it again replaces what it wrote, so
    a job that was cut off can simply repeat its change.  :meth:`compact` merges all
    changes but the latest one; merged changes can't be repeated."""

    def __init__(self, store: TableStore, buckets: int = 32):
        self.store, self.buckets = store, buckets

    def _generation(self) -> int:
        """The newest complete folder of sums; an unfinished one has no success mark."""
        number = 0
        while self.store.exists(f"season_sums/{number + 1}/_SUCCESS"):
            number += 1
        return number

    def _path(self, generation: int) -> str:
        return self.store.path(f"season_sums/{generation}")

    def apply(self, change: str, lines: DataFrame, sign: str | None = None) -> None:
        """Store what some distinct player lines add; column ``sign`` is 1 for
        lines that come and -1 for lines that go."""
        weight = F.col(sign) if sign else F.lit(1)
        # Of every name in a game, the number of lines that carry it.
        name = F.struct(F.coalesce(game_code_of("game_id"), F.lit(2**62)).alias("code"), F.col("player").alias("name"))
        rows = in_phase(lines).withColumn("name", F.when(F.col("player").isNotNull(), name))
        (rows.groupBy(*SEASON_KEY, "name").agg(*season_sums(sign), F.sum(weight).cast("long").alias("named"))
         .withColumn("bucket", F.pmod(F.xxhash64("player_id"), F.lit(self.buckets)).cast("int"))
         .withColumn("change", F.lit(change))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PLACE)
         .parquet(self._path(self._generation())))

    def _stored(self) -> DataFrame:
        return self.store.spark.read.parquet(self._path(self._generation())).withColumn("change", F.col("change").cast("string"))

    @staticmethod
    def _added(rows: DataFrame, keys: list[str]) -> DataFrame:
        sums = [c for c in rows.columns if c.endswith(("__s", "__n")) or c in ("lines", "named")]
        return rows.groupBy(*keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in sums])

    def averages(self, players: list[str] | None = None) -> DataFrame:
        """Season averages of all players, or of some; their buckets alone are read."""
        rows = self._stored()
        if players is not None:
            ids = self.store.spark.createDataFrame([(p,) for p in players], "player_id string")
            buckets = [r.bucket for r in ids.select(
                F.pmod(F.xxhash64("player_id"), F.lit(self.buckets)).alias("bucket")).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(buckets)).join(ids, "player_id", "left_semi")
        named = self._added(rows, [*SEASON_KEY, "name"])
        name = F.min(F.when(F.col("named") > 0, F.col("name")))["name"].alias("player")
        names = named.groupBy(*SEASON_KEY).agg(name, *[
            F.sum(c).cast(named.schema[c].dataType).alias(c) for c in named.columns if c not in (*SEASON_KEY, "name")])
        return averages_of(names.where("lines > 0"), ["player_id", "player", "season_code"])

    def compact(self) -> None:
        """Merge all changes but the latest by name into one, in a new folder."""
        rows = self._stored()
        latest = rows.agg(F.max("change")).first()[0]
        change = F.when(F.col("change") == latest, F.col("change")).otherwise("")
        merged = self._added(rows.withColumn("change", change), [*SEASON_KEY, "name", *PLACE])
        (merged.where("change != '' or lines != 0 or named != 0").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(*PLACE).parquet(self._path(self._generation() + 1)))
