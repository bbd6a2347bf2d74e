"""What the runs of a response log delivered, one after the other.

Runs follow each other in the text order of their stamps.  Every job here reads
the log once and compares a player's or a line's runs side by side, however many
there are; no run is computed anew for each one after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.rows import row_fingerprint
from courtside.operators.relational import in_phase
from courtside.operators.season_stats import NEEDED, SEASON_KEY, averages_of, display_order, season_sums
from courtside.schemas import SEASON_STAT_METRICS


def line_history(by_run: DataFrame) -> DataFrame:
    """Every version of each player line, with the runs that began and ended it.

    ``by_run`` holds each run's distinct lines after their ``run_stamp``.  All
    lines that a run gives for one ``game_player_id`` are one version, which lasts
    until a later run gives other ones."""
    line = F.struct(*[c for c in by_run.columns if c != "run_stamp"])
    versions = by_run.groupBy("game_player_id", "run_stamp").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    runs = Window.partitionBy("game_player_id").orderBy("run_stamp")
    begun = versions.withColumn("before", F.lag("lines").over(runs)).where(~F.col("lines").eqNullSafe(F.col("before")))
    spans = begun.withColumn("valid_to", F.lead("run_stamp").over(runs))
    return (spans.select(F.explode("lines").alias("line"), F.col("run_stamp").alias("valid_from"), "valid_to")
            .select("line.*", "valid_from", "valid_to"))


def lines_as_of(history: DataFrame, moments: DataFrame, moment: str = "run_stamp") -> DataFrame:
    """The lines that were current after each run of ``moments``, with its stamp."""
    after = history.valid_to.isNull() | (history.valid_to > moments[moment])
    return moments.join(history, (history.valid_from <= moments[moment]) & after).drop("valid_from", "valid_to")


def season_stats_history(by_run: DataFrame) -> DataFrame:
    """The season averages that each run changed, with their values after it.

    A line counts from the first run that gives it.  Sums of the lines that a run
    adds are small, and their running totals give the averages after every run."""
    columns = [c for c in by_run.columns if c != "run_stamp"]
    keyed = in_phase(by_run).select("run_stamp", *NEEDED, *row_fingerprint(columns))
    first = keyed.groupBy(*[c for c in keyed.columns if c != "run_stamp"]).agg(F.min("run_stamp").alias("run_stamp"))
    key = [*SEASON_KEY, "run_stamp"]
    added = first.groupBy(*key).agg(display_order().alias("name"), *season_sums())
    runs = Window.partitionBy(*SEASON_KEY).orderBy("run_stamp")
    known = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = added.select(*key, F.min("name").over(known)["name"].alias("player"), *[
        F.sum(c).over(known).alias(c) for c in added.columns if c.endswith(("__s", "__n"))])
    rows = averages_of(totals, ["run_stamp", "player_id", "player", "season_code"])
    values = F.struct("player", *SEASON_STAT_METRICS)
    rows = rows.withColumn("before", F.lag(values).over(runs)).withColumn("after", values)
    change = F.when(F.col("before").isNull(), "new").otherwise("changed")
    return (rows.where(~F.col("after").eqNullSafe(F.col("before")))
            .select("run_stamp", change.alias("change"), "player_id", "player", "season_code", *SEASON_STAT_METRICS))
