"""Every derived view of the response log, built from one decoded frame.

``ResponseLog`` wraps the raw log and the run parameters and exposes the
ingest's intermediate results as DataFrames: accepted attempts, the decoded
rows of accepted attempts with their game's header context, the season
cut-off, failures, and the three flattened tables.  Each view is a lazy plan;
call :meth:`persist_detail` before using several views in one job so bodies
are decoded once.

Shuffles: attempt and game aggregates are keyed by attempt/game and
pre-aggregate; the accepted rows are then clustered once by game, which also
serves the per-game window (header context, failure counts).  The cut-off is a
prefix sum over one small row per game, so no task needs a whole run's bodies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.payload import is_object, parse_body, variant_as
from courtside.functions.running import totals_before
from courtside.functions.scalars import (BUCKET_COUNTERS, elapsed_label, game_id,
                                         phase_bucket)
from courtside.operators import attempts as att
from courtside.operators.attempts import GAME_KEY, RUN_KEY
from courtside.operators.payloads import (COMPARISON, HEADER, comparison_columns, header_columns,
                                          header_date, header_game, header_label, header_round,
                                          header_valid, player_columns, with_box_analysis)
from courtside.schemas import RESPONSES, RUNS
from courtside.session import scratch_path

DEFAULT_FAILURE_LIMIT = 50
FINAL_FOUR_GAMES = 4
FAILURE_REASONS = ["not_json", "bad_header", "no_context", "bad_comparison", "bad_boxscore"]


def decode(rows: DataFrame) -> DataFrame:
    """Log rows with what the ingest's rules need to know of their bodies."""
    api = F.col("api")
    parsed = rows.withColumn("v", parse_body("body"))
    v = F.col("v")
    parsed = parsed.withColumn("is_object", is_object(v))
    parsed = parsed.withColumn("obj", F.when(api == "Header", variant_as(v, "$", HEADER)))
    parsed = parsed.withColumn("metrics", F.when(api == "Comparison", variant_as(v, "$", COMPARISON)))
    parsed = with_box_analysis(parsed, is_box=api == "Boxscore")
    obj = F.col("obj")
    is_header = api == "Header"
    valid = F.coalesce(is_header & header_valid(v, obj), F.lit(False))
    return parsed.select(
        "response_id", *GAME_KEY, "attempt", "api", "url", "status_code", "body",
        "fetched_at",
        v.isNotNull().alias("is_json"),
        "is_object",
        obj, "metrics",
        valid.alias("header_valid"),
        obj["Phase"].alias("raw_phase"),
        F.when(valid, header_label(obj)).alias("label"),
        F.when(valid, header_round(obj)).alias("header_round"),
        "box")


def response_marks(log: DataFrame) -> DataFrame:
    """Every response without its body but with what the rules found in it.

    A log of marks answers all questions about attempts, failures, phases and the
    cut-off at a small part of the log's size; it can't be flattened."""
    rows = decode(log.select(*[F.col(f.name).cast(f.dataType) for f in RESPONSES.fields]))
    return rows.drop("body", "obj", "metrics").withColumn("box", F.struct(F.col("box.error").alias("error")))


class ResponseLog:
    """The response log of one or more ingest runs and their parameters.

    ``responses`` is the log itself or its :func:`response_marks`.

    ``seasons`` restricts the log to those season codes and ``start_code``
    ignores games below an explicit first game code.  ``keep_decoded`` holds
    decoded rows until :meth:`unpersist`, so that bodies are decoded once; a
    stream, which makes a new log for every micro-batch, turns it off.
    """

    def __init__(self, responses: DataFrame, runs: DataFrame,
                 seasons: list[str] | None = None, start_code: int | None = None,
                 keep_decoded: bool = True):
        log = responses
        if "is_json" not in log.columns:
            log = log.select(*[F.col(f.name).cast(f.dataType) for f in RESPONSES.fields])
        run_cols = runs.select(*[F.col(f.name).cast(f.dataType) for f in RUNS.fields])
        if seasons:
            log = log.where(F.col("season_code").isin(list(seasons)))
            run_cols = run_cols.where(F.col("season_code").isin(list(seasons)))
        if start_code is not None:
            log = log.where(F.col("game_code") >= F.lit(int(start_code)))
        self.log = log
        # Copies of a run row are identical; keep one per run and season.
        self.runs = run_cols.dropDuplicates(RUN_KEY)
        self._detail_path: str | None = None
        self._holders = 0
        self._lines: dict[bool, DataFrame] = {}
        self._decoded_cache: DataFrame | None = None
        self.keep_decoded = keep_decoded

    # ---------------------------------------------------------- attempts
    @cached_property
    def games(self) -> DataFrame:
        """Per run, season and game: attempts and the accepted attempt."""
        return att.game_attempts(att.attempt_outcomes(self.log))

    def accepted_attempts(self) -> DataFrame:
        return self.games.select(*GAME_KEY, "attempts", "spoiled_attempts", "accepted_attempt",
                                 F.col("accepted_requests").alias("requests"))

    def pending_games(self) -> DataFrame:
        return att.pending_games(self.games)

    def throttle_report(self) -> DataFrame:
        return att.throttle_report(self.games)

    # ----------------------------------------------------------- decoding
    @cached_property
    def decoded(self) -> DataFrame:
        """Rows of accepted attempts with their body decoded once, each
        response once, clustered by game.

        Only the values that the tables need are read of Header and Comparison
        bodies; a box score is read through its VARIANT in staged projections.
        """
        # One shuffle of body-carrying rows (accepted attempts only), then
        # every body is decoded in parallel after it.
        rows = att.clustered(att.accepted_rows(self.log, self.games), GAME_KEY)
        return decode(rows) if "body" in rows.columns else rows

    @cached_property
    def detail(self) -> DataFrame:
        """Decoded accepted rows with game context, failure reason, season
        cut-off and publication flags."""
        api = F.col("api")
        is_header = api == "Header"
        w_game = Window.partitionBy(*GAME_KEY)
        d = self.decoded
        if self.keep_decoded:
            # Two branches read the decoded rows.
            d = self._decoded_cache = d.persist(StorageLevel.MEMORY_AND_DISK)
        d = d.select(
            "*",
            (F.max(F.col("header_valid").cast("int")).over(w_game) == 1).alias("header_ok"),
            F.max("header_round").over(w_game).alias("ctx_round"),
            F.max("label").over(w_game).alias("ctx_label"),
            F.max(is_header.cast("int")).over(w_game).alias("has_header_row"),
            F.max(F.when(is_header, F.col("status_code"))).over(w_game).alias("header_status"),
            F.max(F.when(is_header, F.col("is_json").cast("int"))).over(w_game)
            .alias("header_json"),
            (F.min("response_id").over(w_game) == F.col("response_id")).alias("game_first_row"))
        reason = (F.when(~F.col("is_json"), "not_json")
                  .when(is_header & ~F.col("header_valid"), "bad_header")
                  .when(api.isin("Boxscore", "Comparison") & ~F.col("header_ok"), "no_context")
                  .when((api == "Comparison") & ~F.col("is_object"), "bad_comparison")
                  .when((api == "Boxscore") & F.col("box.error").isNotNull(), "bad_boxscore"))
        d = d.withColumn("reason", reason)
        final_four = (F.col("header_valid") & F.col("label").startswith("FinalFour")).cast("long")
        failed = F.col("reason").isNotNull().cast("long")
        d = d.select("*", F.sum(final_four).over(w_game).alias("final_four_game"),
                     F.sum(failed).over(w_game).alias("failures_game"))
        # One compact row per game; a prefix sum over buckets of games
        # spreads even a single enormous run over many tasks.
        per_game = d.where("game_first_row").select(*GAME_KEY, "final_four_game", "failures_game")
        cut = totals_before(per_game, RUN_KEY, "game_code", ["final_four_game", "failures_game"])
        d = d.join(cut.select(*GAME_KEY, F.col("final_four_game_before").alias("final_four_before"),
                              F.col("failures_game_before").alias("failures_before")), GAME_KEY)
        limits = self.runs.select(*RUN_KEY, "failed_extractions_limit")
        pending = att.first_pending(self.games)
        d = d.join(limits, RUN_KEY, "left").join(pending, RUN_KEY, "left")
        limit = F.coalesce(F.col("failed_extractions_limit"), F.lit(DEFAULT_FAILURE_LIMIT))
        kept = ((F.col("final_four_before") < FINAL_FOUR_GAMES)
                & (F.col("failures_before") <= limit))
        below_pending = (F.col("first_pending_code").isNull()
                         | (F.col("game_code") < F.col("first_pending_code")))
        return d.select(
            "*",
            F.upper(F.col("ctx_label")).alias("ctx_phase"),
            kept.alias("kept"),
            (kept & below_pending).alias("publishable"),
            limit.alias("failure_limit"))

    def persist_detail(self) -> "ResponseLog":
        """Keep the decoded detail for reuse by several outputs of one job.

        It is kept as a file below the shared scratch folder, so that each output
        reads only its columns and no bodies take up memory.  It stays until
        :meth:`unpersist` was called as often as this."""
        self._holders += 1
        if self._detail_path is None:
            spark, lazy = self.log.sparkSession, self.detail
            self._detail_path = scratch_path(spark, "decoded")
            try:
                self.__dict__["detail"] = self._kept("detail", lazy)
            finally:
                self._drop_decoded()
        return self

    def _kept(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows``, made once and read back from a file beside the decoded detail."""
        path = f"{self._detail_path}/{name}"
        rows.write.parquet(path)
        return self.log.sparkSession.read.schema(rows.schema).parquet(path)

    def _drop_decoded(self) -> None:
        if self._decoded_cache is not None:
            self._decoded_cache.unpersist()
            self._decoded_cache = None

    def unpersist(self) -> None:
        """Remove what :meth:`persist_detail` kept; the views can still be made anew."""
        self._drop_decoded()
        self._holders = max(0, self._holders - 1)
        if self._detail_path is not None and not self._holders:
            spark = self.log.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(self._detail_path)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._detail_path = None
            self._lines.clear()
            self.__dict__.pop("detail", None)

    # ----------------------------------------------------------- cut-off
    def season_cutoff(self) -> DataFrame:
        return (self.detail.where("game_first_row")
                .select(*GAME_KEY, "final_four_before", "failures_before", "kept"))

    def cutoff_alerts(self) -> DataFrame:
        """The kept game at which Final Four games reach four or failures
        exceed the limit, per run and season that reaches it."""
        games = self.detail.where("game_first_row AND kept")
        ff_total = F.col("final_four_before") + F.col("final_four_game")
        fail_total = F.col("failures_before") + F.col("failures_game")
        by_ff = ff_total >= FINAL_FOUR_GAMES
        by_fail = fail_total > F.col("failure_limit")
        hits = games.where(by_ff | by_fail).select(
            *RUN_KEY, F.col("game_code").alias("stop_game_code"),
            F.when(by_ff & by_fail, "both").when(by_ff, "final_four").otherwise("failures")
            .alias("reason"),
            ff_total.alias("final_four"), fail_total.alias("failures"))
        first = hits.groupBy(*RUN_KEY).agg(F.min("stop_game_code").alias("stop_game_code"))
        return hits.join(first, RUN_KEY + ["stop_game_code"], "left_semi")

    # ---------------------------------------------------------- failures
    def failure_log(self) -> DataFrame:
        return (self.detail.where(F.col("kept") & F.col("reason").isNotNull())
                .select(*GAME_KEY, "api", "url", "status_code", "reason"))

    def requests(self) -> DataFrame:
        """Requests of accepted attempts within the cut-off, with their answers and what failed."""
        return self.detail.where("kept").select("season_code", "game_code", "api", "url", "status_code", "body", "reason")

    def failure_counts(self) -> DataFrame:
        d = self.detail
        failed = d["kept"] & d["reason"].isNotNull()
        aggs = [F.count(F.when(failed, 1)).alias("failed_requests"),
                F.count_distinct(F.when(failed, F.col("game_code"))).alias("failed_games")]
        aggs += [F.count(F.when(failed & (F.col("reason") == r), 1)).alias(r)
                 for r in FAILURE_REASONS]
        return d.groupBy(*RUN_KEY).agg(*aggs)

    # ------------------------------------------------------------ phases
    def _valid_kept_headers(self) -> DataFrame:
        return self.detail.where(F.col("header_valid") & F.col("kept"))

    def phase_counts(self) -> DataFrame:
        d = self.detail
        counted = d["header_valid"] & d["kept"]
        bucket = phase_bucket(F.col("label"))
        aggs = [F.count_distinct(F.when(counted, F.col("game_code"))).alias("total_number_of_games")]
        aggs += [F.count_distinct(F.when(counted & (bucket == b), F.col("game_code"))).alias(name)
                 for b, name in BUCKET_COUNTERS]
        return d.groupBy(*RUN_KEY).agg(*aggs)

    def unknown_phases(self) -> DataFrame:
        return (self._valid_kept_headers().where(phase_bucket(F.col("label")).isNull())
                .select(*GAME_KEY, F.col("label").alias("phase_label"), "url"))

    def phase_label_map(self) -> DataFrame:
        """Every valid accepted header, whether or not within the cut-off."""
        return (self.detail.where(F.col("header_valid"))
                .groupBy(F.col("raw_phase"))
                .agg(F.first("label").alias("label"), F.count(F.lit(1)).alias("headers"))
                .select("raw_phase", "label", F.upper("label").alias("stored_phase"),
                        phase_bucket(F.col("label")).alias("bucket"), "headers"))

    # ------------------------------------------------------------ summary
    def run_summary(self) -> DataFrame:
        """One audit record per run row that has log rows, from a single
        aggregation over the decoded detail."""
        d = self.detail
        counted = d["header_valid"] & d["kept"]
        bucket = phase_bucket(F.col("label"))
        failed = d["kept"] & d["reason"].isNotNull()
        unknown = F.when(counted & bucket.isNull(), F.struct(
            "game_code", F.col("label").alias("phase"), "url"))
        aggs = [F.count_distinct(F.when(counted, F.col("game_code")))
                .alias("total_number_of_games")]
        aggs += [F.count_distinct(F.when(counted & (bucket == b), F.col("game_code"))).alias(name)
                 for b, name in BUCKET_COUNTERS]
        aggs += [F.count(F.when(failed, 1)).alias("number_of_failed_extractions"),
                 F.max(F.when(d["kept"], F.col("game_code"))).alias("game_code_counter"),
                 F.max(F.when(d["kept"], F.col("fetched_at"))).alias("last_fetched_at"),
                 F.sort_array(F.collect_list(unknown)).alias("unknown_list")]
        per_run = d.groupBy(*RUN_KEY).agg(*aggs)
        requested = self.games.groupBy(*RUN_KEY).agg(F.min("game_code").alias("first_requested"))
        runs = self.runs.join(requested, RUN_KEY, "inner")
        out = runs.join(per_run, RUN_KEY, "left")
        count_cols = ["total_number_of_games"] + [name for _, name in BUCKET_COUNTERS]
        unknown_phase = F.transform(
            F.coalesce(F.col("unknown_list"), F.array().cast(
                "array<struct<game_code:bigint,phase:string,url:string>>")),
            lambda x: F.struct(x["phase"].alias("phase"), x["url"].alias("url")))
        return out.select(
            *RUN_KEY, "competition",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols],
            F.coalesce("number_of_failed_extractions", F.lit(0)).cast("long")
            .alias("number_of_failed_extractions"),
            F.col("failed_extractions_limit").alias("limit_of_failed_extractions"),
            "game_code_counter",
            F.coalesce("game_code_start", "first_requested").alias("game_code_start"),
            unknown_phase.alias("unknown_phase"),
            elapsed_label(F.col("started_at"), F.col("last_fetched_at")).alias("time_counter"))

    # ----------------------------------------------------------- flatten
    def _headers(self, rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        obj = F.col("obj")
        return rows.select(
            *extra, game_id("season_code", "game_code").alias("game_id"),
            header_game(obj).alias("game"),
            header_date(obj).alias("date"),
            F.col("header_round").alias("round"),
            F.upper(F.col("label")).alias("phase"),
            "season_code",
            *header_columns(obj))

    def _comparisons(self, rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        return rows.select(
            *extra, game_id("season_code", "game_code").alias("game_id"),
            F.col("ctx_round").alias("round"), F.col("ctx_phase").alias("phase"),
            "season_code", *comparison_columns(F.col("metrics")))

    def _box_lines(self, rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        players = rows.select(
            *extra,
            game_id("season_code", "game_code").alias("game_id"),
            F.col("box.game").alias("game"), F.col("ctx_round").alias("round"),
            F.col("ctx_phase").alias("phase"), "season_code",
            F.explode("box.kept").alias("p"))
        p = F.col("p")
        cols = player_columns(p)
        context = ["game_id", "game", "round", "phase", "season_code"]
        flat = players.select(*extra, *context, *cols)
        return flat.select(
            *extra, F.concat("game_id", F.lit("_"), "player_id").alias("game_player_id"), *context,
            *[c for c in flat.columns if c not in (*extra, *context)])

    def _rows(self, api: str, publish_only: bool) -> DataFrame:
        gate = "publishable" if publish_only else "kept"
        return self.detail.where((F.col("api") == api) & F.col(gate))

    def headers(self, publish_only: bool = False) -> DataFrame:
        """Typed game rows of valid accepted headers within the cut-off."""
        rows = self._rows("Header", publish_only).where("header_valid")
        return self._headers(rows).distinct()

    def comparisons(self, publish_only: bool = False) -> DataFrame:
        """Team comparison rows of object payloads whose game has a valid header."""
        rows = self._rows("Comparison", publish_only).where("is_object AND header_ok")
        return self._comparisons(rows).distinct()

    def box_score_lines(self, publish_only: bool = False) -> DataFrame:
        """Player lines of box scores whose game has a valid header.

        While the decoded detail is kept, so are the lines: reading them costs
        more than all other tables together."""
        if publish_only in self._lines:
            return self._lines[publish_only]
        rows = self._rows("Boxscore", publish_only).where("header_ok AND box IS NOT NULL")
        lines = self._box_lines(rows).distinct()
        if self._detail_path is not None:
            lines = self._lines[publish_only] = self._kept(f"lines-{publish_only}", lines)
        return lines

    def rows_by_run(self, table: str) -> DataFrame:
        """What each run delivers to a flat table: its distinct published rows after their ``run_stamp``."""
        api, usable, flatten = {
            "game_headers": ("Header", "header_valid", self._headers),
            "team_comparisons": ("Comparison", "is_object AND header_ok", self._comparisons),
            "box_score_lines": ("Boxscore", "header_ok AND box IS NOT NULL", self._box_lines)}[table]
        return flatten(self._rows(api, publish_only=True).where(usable), ("run_stamp",)).distinct()

    def bronze(self) -> DataFrame:
        """Five-column envelope of every kept accepted response whose body is
        JSON, body exactly as received."""
        return (self.detail.where("kept AND is_json")
                .select("season_code", "game_code", "api",
                        F.col("run_stamp").alias("ingestion_time"),
                        F.col("body").alias("raw_json")))

    # ------------------------------------------------------- diagnostics
    def roster_check(self) -> DataFrame:
        return (self.decoded.where((F.col("api") == "Boxscore") & F.col("is_json"))
                .select(*GAME_KEY, F.col("box.listed").alias("listed"),
                        F.size("box.kept").cast("long").alias("kept"),
                        F.col("box.error").alias("error")))

    def context_orphans(self) -> DataFrame:
        d = self.detail
        problem = (F.when(F.col("has_header_row") == 0, "missing")
                   .when(F.col("header_json") == 0, "not_json").otherwise("invalid"))
        return (d.where(F.col("api").isin("Boxscore", "Comparison") & F.col("is_json")
                        & ~F.col("header_ok"))
                .select(*GAME_KEY, "api", "header_status", problem.alias("header_problem")))
