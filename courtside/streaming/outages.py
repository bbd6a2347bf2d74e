"""Outages of the endpoint, kept up to date while responses arrive in any order.

Time is cut into bins as long as the pause that ends an outage.  Troubled
responses of one bin always belong to the same outage, and so outages follow
from each bin's first and last response.  A micro-batch adds its own small rows
and reads none; a late response that closes a gap joins two outages when the
bins are next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.running import totals_before

COUNTS = ["responses", "throttled", "transport_errors", "server_errors"]


def troubled_bins(responses: DataFrame, pause: int = 300) -> DataFrame:
    """Per bin of ``pause`` seconds and game: first, last and number of its throttled,
    broken-off and failed responses, by kind."""
    status = F.col("status_code")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("fetched_at"))
    troubled = responses.where(status.isNull() | (status == 429) | (status >= 500))
    return troubled.groupBy(F.floor(micros / (pause * 1_000_000)).alias("bin"), "season_code", "game_code").agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count(F.lit(1)).alias("responses"),
        F.count_if(status == 429).alias("throttled"), F.count_if(status.isNull()).alias("transport_errors"),
        F.count_if(status >= 500).alias("server_errors"))


def outages(bins: DataFrame, pause: int = 300) -> DataFrame:
    """One row per outage: troubled responses at most ``pause`` seconds apart."""
    spans = bins.groupBy("bin").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                    *[F.sum(c).alias(c) for c in COUNTS])
    # Only the bin just before can hold a response that is near enough.
    before = spans.select((F.col("bin") + 1).alias("bin"), F.col("last").alias("before"))
    gap = F.timestamp_diff("MICROSECOND", F.col("before"), F.col("first"))
    begun = F.when(gap <= pause * 1_000_000, 0).otherwise(1)
    marked = spans.join(before, "bin", "left").withColumn("begun", begun).withColumn("all", F.lit(0))
    placed = totals_before(marked, ["all"], "bin", ["begun"]).withColumn("outage", F.col("begun_before") + F.col("begun"))
    games = (bins.select("bin", "season_code", "game_code").join(placed.select("bin", "outage"), "bin")
             .groupBy("outage").agg(F.count_distinct("season_code", "game_code").alias("games")))
    return (placed.groupBy("outage").agg(F.min("first").alias("outage_start"), F.max("last").alias("outage_end"),
                                         *[F.sum(c).alias(c) for c in COUNTS])
            .join(games, "outage").drop("outage"))
