"""Ingesting a response log into a table store.

Order of writes: bronze, failure log, team comparisons, player lines, game
headers, run summaries.  Headers go last because the next run resumes after
the latest stored header: a job stopped before its headers are written is
simply fetched and ingested again.  Every table write adds only rows the
table lacks, so re-running the ingest after a stop at any point, or on a log
it has already seen, leaves the same tables as one uninterrupted run.

Published games are those within the season cut-off and below the first
pending game of their run and season; bronze, the failure log and the run
summary describe every accepted attempt within the cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.rows import null_safe_subtract, row_fingerprint
from courtside.functions.scalars import season_of_date
from courtside.operators.relational import union_batches
from courtside.operators.stored import resume_points
from courtside.plans.response_log import ResponseLog
from courtside.sources.store import TableStore

INGEST_STEPS = ("bronze", "failures", "comparisons", "box_score_lines", "headers", "summaries")
FLAT_TABLES = ["game_headers", "team_comparisons", "box_score_lines"]


def ingest(log: ResponseLog, store: TableStore, steps: tuple[str, ...] = INGEST_STEPS,
           bronze_mode: str = "append") -> None:
    """Land, flatten and audit every run of ``log`` into ``store``.

    ``steps`` names the writes to perform, in the fixed order above; a
    shorter tuple runs part of the job (the rest can follow later).
    ``bronze_mode`` "overwrite" replaces the endpoints and seasons that have new
    rows instead of adding to them.
    """
    unknown = set(steps) - set(INGEST_STEPS)
    if unknown:
        raise ValueError(f"unknown ingest steps: {sorted(unknown)}")
    log.persist_detail()
    try:
        if "bronze" in steps and bronze_mode == "overwrite":
            store.replace_partitions("bronze", log.bronze())
        elif "bronze" in steps:
            store.append_distinct("bronze", log.bronze())
        if "failures" in steps:
            failures = log.failure_log()
            store.append_distinct("failure_log", failures)
            store.write_failure_lines(failures, log.runs)
        if "comparisons" in steps:
            store.append_distinct("team_comparisons", log.comparisons(publish_only=True))
        if "box_score_lines" in steps:
            store.append_distinct("box_score_lines", log.box_score_lines(publish_only=True))
        if "headers" in steps:
            store.append_distinct("game_headers", log.headers(publish_only=True))
        if "summaries" in steps:
            store.write_run_summaries(log.run_summary())
    finally:
        log.unpersist()


def season_starts(spark: SparkSession, headers: DataFrame, runs: DataFrame,
                  seasons: list[str] | None = None, start_code: int | None = None) -> dict[str, int]:
    """First game code that a scheduled ingest takes of each season.

    ``seasons`` defaults to the season in which the latest run started.  The first
    one starts at ``start_code``, else after its latest stored header; every later
    one starts at 1.  Without seasons and runs there is nothing to ingest.
    """
    if seasons is None:
        latest = runs.agg(season_of_date(F.max("started_at")).alias("season")).first().season
        seasons = [latest] if latest else []
    if not seasons:
        return {}
    first = resume_points(spark, headers, seasons[:1], start_code).first().start_code
    return dict.fromkeys(seasons, 1) | {seasons[0]: first}


def run_ingest(spark: SparkSession, responses: DataFrame, runs: DataFrame, store: TableStore,
               seasons: list[str] | None = None, start_code: int | None = None,
               steps: tuple[str, ...] = INGEST_STEPS, bronze_mode: str = "append") -> None:
    """Ingest as a scheduled run does: resume after the store's latest header.

    Logged games below their season's start are ignored, so the season cut-off
    counts from there; see :func:`season_starts`.
    """
    starts = season_starts(spark, store.read("game_headers"), runs, seasons, start_code)
    taken = F.lit(False)
    for season, start in starts.items():
        taken = taken | ((F.col("season_code") == season) & (F.col("game_code") >= start))
    runs = runs.where(F.col("season_code").isin(list(starts)))
    ingest(ResponseLog(responses.where(taken), runs), store, steps, bronze_mode)


def latest_run_stamp(runs: DataFrame) -> str | None:
    """Stamp of the run with the greatest start time; on ties the greatest stamp."""
    return runs.agg(F.max(F.struct("started_at", "run_stamp"))["run_stamp"].alias("stamp")).first().stamp


def latest_run(responses: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log rows and run rows of the run with the greatest start time."""
    latest = runs.agg(F.max(F.struct("started_at", "run_stamp")).alias("m")).select(
        F.col("m.run_stamp").alias("run_stamp"))
    return (responses.join(latest, "run_stamp", "left_semi"),
            runs.join(latest, "run_stamp", "left_semi"))


def replay_runs(responses: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log rows and run rows of runs that named an explicit start code."""
    replays = runs.where(F.col("game_code_start").isNotNull()).select("run_stamp", "season_code")
    return (responses.join(replays, ["run_stamp", "season_code"], "left_semi"),
            runs.join(replays, ["run_stamp", "season_code"], "left_semi"))


def new_replayed_lines(log: ResponseLog, stored_lines: DataFrame) -> DataFrame:
    """Distinct flattened lines of ``log`` that equal no stored line."""
    return null_safe_subtract(log.box_score_lines(publish_only=True), stored_lines)


def stored_vs_log(log: ResponseLog, stored: dict[str, DataFrame]) -> DataFrame:
    """Per table and game, how many distinct rows are stored, flattened from the
    log and in both; only seasons that the log holds are compared."""
    flat = {"game_headers": log.headers, "team_comparisons": log.comparisons,
            "box_score_lines": log.box_score_lines}
    covered = log.log.select("season_code").distinct()
    sides = []
    for name, flatten in flat.items():
        new = flatten(publish_only=True)
        # A short list beside the rows: joined by season, all rows of one would meet in a task.
        old = stored[name].select(*new.columns).join(F.broadcast(covered), "season_code", "left_semi")
        sides += [rows.select(F.lit(name).alias("table_name"), "game_id", F.lit(side).alias("side"),
                              *row_fingerprint(new.columns))
                  for side, rows in ((1, old), (2, new))]
    marks = union_batches(*sides)
    key = ["table_name", "game_id"]
    rows = marks.groupBy(*[c for c in marks.columns if c != "side"]).agg(F.bit_or("side").alias("held"))
    counts = rows.groupBy(*key).agg(
        F.count(F.when(F.col("held") != 2, 1)).alias("stored_rows"),
        F.count(F.when(F.col("held") != 1, 1)).alias("log_rows"),
        F.count(F.when(F.col("held") == 3, 1)).alias("common_rows"))
    return counts.withColumn("status", F.expr("""
        case when stored_rows = 0 then 'not_stored' when log_rows = 0 then 'not_in_log'
             when stored_rows = common_rows and log_rows = common_rows then 'same'
             else 'differs' end"""))


def retract_run(log: ResponseLog, store: TableStore, run: str) -> None:
    """Take out of the flat tables what run ``run`` delivered and no other run of
    the log did.  Headers go last, as in an ingest, so that a job stopped on the
    way resumes no later than before; repeating it changes nothing more."""
    log.persist_detail()
    try:
        for name in ("team_comparisons", "box_score_lines", "game_headers"):
            rows = log.rows_by_run(name)
            columns = [c for c in rows.columns if c != "run_stamp"]
            by_others = F.max((F.col("run_stamp") != run).cast("int")).alias("by_others")
            marked = rows.groupBy(*columns).agg(by_others)
            store.remove_rows(name, marked.where("by_others = 0"))
    finally:
        log.unpersist()


def rebuild(log: ResponseLog, store: TableStore) -> None:
    """Replace the seasons the log covers in the three flat tables with what
    the log flattens to; seasons the log does not cover stay as they are."""
    log.persist_detail()
    try:
        covered = log.log.select("season_code").distinct()
        outputs = {
            "team_comparisons": log.comparisons(publish_only=True),
            "box_score_lines": log.box_score_lines(publish_only=True),
            "game_headers": log.headers(publish_only=True),
        }
        for name, rows in outputs.items():
            rows = rows.persist()
            # Covered seasons the log leaves without rows (a bounded list of
            # season codes) are emptied explicitly.
            empty = [r.season_code for r in
                     covered.join(rows.select("season_code").distinct(), "season_code",
                                  "left_anti").collect()]
            store.replace_partitions(name, rows)
            store.clear_partitions(name, empty)
            rows.unpersist()
    finally:
        log.unpersist()
