"""Jobs over a folder of the project's tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``api_responses``, ``ingest_runs``, ``game_headers``, ``team_comparisons``,
``box_score_lines``, ``player_season_stats``) and returns a DataFrame plan.
Nothing is collected; the caller decides where the result goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import approx, players, season_stats, stored, teams
from courtside.plans.response_log import ResponseLog
from courtside.sources.tables import read_table


def response_log(spark: SparkSession, folder: str, seasons: list[str] | None = None,
                 start_code: int | None = None) -> ResponseLog:
    return ResponseLog(read_table(spark, folder, "api_responses"),
                       read_table(spark, folder, "ingest_runs"), seasons, start_code)


def _lines(spark, folder):
    return read_table(spark, folder, "box_score_lines")


def _headers(spark, folder):
    return read_table(spark, folder, "game_headers")


def _comparisons(spark, folder):
    return read_table(spark, folder, "team_comparisons")


# ----------------------------------------------------------- response log

def line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each player line and the runs between which it was current."""
    from courtside.operators.history import line_history as history
    return history(response_log(spark, folder).rows_by_run("box_score_lines"))


def season_stats_history(spark: SparkSession, folder: str) -> DataFrame:
    """The season averages that each run changed, with their values after it."""
    from courtside.operators.history import season_stats_history as history
    return history(response_log(spark, folder).rows_by_run("box_score_lines"))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Payload paths that appeared, vanished or changed type from run to run."""
    from courtside.operators.drift import schema_drift as drift
    return drift(read_table(spark, folder, "api_responses"))


def accepted_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """First unspoiled attempt of every game of every run."""
    return response_log(spark, folder).accepted_attempts()


def pending_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games a run left without an accepted attempt."""
    return response_log(spark, folder).pending_games()


def throttle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Throttles, transport errors and the most retried game per run and season."""
    return response_log(spark, folder).throttle_report()


def season_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Which games of each run and season fall within the season cut-off."""
    return response_log(spark, folder).season_cutoff()


def failure_log(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Failed requests of accepted attempts within the cut-off, with reasons; also
    written as one list of lines per run and season."""
    log, store = response_log(spark, folder), _store(spark, store_root, "failures")
    store.write_table("failure_log", log.failure_log(), "overwrite")
    failures = store.read("failure_log")
    store.write_failure_lines(failures, log.runs)
    return failures


def failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests and games per run and season, by reason."""
    return response_log(spark, folder).failure_counts()


def phase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid games per run and season, in total and per phase bucket."""
    return response_log(spark, folder).phase_counts()


def unknown_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Games whose phase label falls in no bucket."""
    return response_log(spark, folder).unknown_phases()


def run_summary(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """One audit record per run and season, stored as JSON and read back."""
    summary = response_log(spark, folder).run_summary()
    store = _store(spark, store_root, "summaries")
    store.write_run_summaries(summary)
    return store.read_run_summaries(summary.schema)


def phase_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Raw phase texts with their label, stored phase, bucket and header count."""
    return response_log(spark, folder).phase_label_map()


def roster_check(spark: SparkSession, folder: str) -> DataFrame:
    """Listed and kept players of every accepted box score, with the error."""
    return response_log(spark, folder).roster_check()


def context_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Box scores and comparisons whose header in the same attempt is unusable."""
    return response_log(spark, folder).context_orphans()


def cutoff_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The game and reason at which each run and season hit its cut-off."""
    return response_log(spark, folder).cutoff_alerts()


def flatten_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed game rows of every accepted valid header within the cut-off."""
    return response_log(spark, folder).headers()


def flatten_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Team comparison rows of accepted comparisons with a valid header."""
    return response_log(spark, folder).comparisons()


def flatten_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Player lines of accepted box scores with a valid header."""
    return response_log(spark, folder).box_score_lines()


# -------------------------------------------------------- season stats

def season_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Regular-season averages and shooting accuracy per player and season."""
    return season_stats.season_averages(_lines(spark, folder))


def season_stats_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a refresh of the published season stats would change, per key."""
    fresh = season_stats.season_averages(_lines(spark, folder))
    return season_stats.season_stats_changes(read_table(spark, folder, "player_season_stats"),
                                             fresh)


# -------------------------------------------------------- stored tables

def latest_stored_game(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored game per season by numeric game code."""
    return stored.latest_stored_game(_headers(spark, folder))


def resume_points(spark: SparkSession, folder: str, seasons: list[str] | None = None,
                  start: int | None = None) -> DataFrame:
    """Game code a new run of each season starts from."""
    return stored.resume_points(spark, _headers(spark, folder), seasons, start)


def missing_game_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps below each season's latest stored game code."""
    return stored.missing_game_codes(_headers(spark, folder))


def orphan_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games missing from at least one of the three stored tables."""
    return stored.orphan_games(_headers(spark, folder), _comparisons(spark, folder),
                               _lines(spark, folder))


def repair_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that fetch the games which resuming would leave incomplete."""
    return stored.repair_requests(spark, read_table(spark, folder, "api_responses"), _headers(spark, folder),
                                  _comparisons(spark, folder), _lines(spark, folder))


def stored_vs_log(spark: SparkSession, folder: str) -> DataFrame:
    """How far the stored tables agree with what the response log flattens to."""
    from courtside.plans.ingest import FLAT_TABLES, stored_vs_log as compare
    return compare(response_log(spark, folder), {name: read_table(spark, folder, name) for name in FLAT_TABLES})


def season_code_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored games whose date lies outside their season."""
    return stored.season_code_check(_headers(spark, folder))


def conflicting_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Player lines stored in several differing versions."""
    return stored.conflicting_lines(_lines(spark, folder))


def rebound_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose total rebounds differ from offensive plus defensive."""
    return stored.rebound_total_mismatch(_lines(spark, folder))


def box_vs_header_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Game scores reconciled with summed player points."""
    return stored.box_vs_header_scores(_headers(spark, folder), _lines(spark, folder))


def comparison_vs_box_points(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison starters and bench points reconciled with player lines."""
    return stored.comparison_vs_box_points(_comparisons(spark, folder), _lines(spark, folder),
                                           _headers(spark, folder))


# -------------------------------------------------------------- players

def duplicate_players(spark: SparkSession, folder: str) -> DataFrame:
    """Player ids that probably belong to one person."""
    from courtside.operators.same_person import duplicate_players as find
    return find(_lines(spark, folder))


def unbeaten_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Player seasons that no other season beats in every average."""
    from courtside.operators.skyline import skyline
    from courtside.schemas import SEASON_STAT_METRICS
    return skyline(season_stats.season_averages(_lines(spark, folder)), SEASON_STAT_METRICS)


def starting_groups(spark: SparkSession, folder: str, least_share: float = 0.5) -> DataFrame:
    """Players whom a team regularly starts together, from pairs to whole fives."""
    from courtside.operators.lineups import starting_groups as groups
    return groups(_lines(spark, folder), least_share)


def player_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display name and spelling counts per player."""
    return players.player_names(_lines(spark, folder))


def player_career_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Career totals per player across seasons and phases."""
    return players.player_career_totals(_lines(spark, folder))


def season_leaders(spark: SparkSession, folder: str, min_games: int = 5) -> DataFrame:
    """Top ten regular-season scorers per season."""
    return players.season_leaders(_lines(spark, folder), min_games)


def player_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per-player game log with seconds played and game date."""
    return players.player_game_log(_lines(spark, folder), _headers(spark, folder))


def minutes_played(spark: SparkSession, folder: str) -> DataFrame:
    """Total and average playing time per player and season."""
    return players.minutes_played(_lines(spark, folder))


def double_doubles(spark: SparkSession, folder: str) -> DataFrame:
    """Double-doubles and triple-doubles per player and season."""
    return players.double_doubles(_lines(spark, folder))


def player_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling five-game scoring average per player and season."""
    return players.player_rolling_form(_lines(spark, folder))


def shooting_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Shooting totals and ratio-of-totals accuracy per player, season and phase."""
    return players.shooting_totals(_lines(spark, folder))


def transferred_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players who played for several teams in one season."""
    return players.transferred_players(_lines(spark, folder))


# ---------------------------------------------------------------- teams

def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Wins, losses and points per team, season and phase."""
    return teams.team_standings(_headers(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Results between each pair of teams per season."""
    return teams.head_to_head(_headers(spark, folder))


def team_comparison_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals of comparison metrics per team."""
    return teams.team_comparison_totals(_comparisons(spark, folder), _headers(spark, folder))


def quarter_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Average points per quarter per team and season."""
    return teams.quarter_scoring(_headers(spark, folder))


def referee_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Games officiated per referee and season."""
    return teams.referee_workload(_headers(spark, folder))


def coach_records(spark: SparkSession, folder: str) -> DataFrame:
    """Wins and losses per coach and season."""
    return teams.coach_records(_headers(spark, folder))


def pregame_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of both sides before each stored game."""
    return teams.pregame_features(_headers(spark, folder))


def team_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's offence and defence per 100 possessions, per season."""
    return teams.team_efficiency(_lines(spark, folder))


# --------------------------------------------------------------- approx

def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct players and games per season and phase."""
    return approx.approx_distinct_players(_lines(spark, folder))


def approx_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate points quantiles per regular season."""
    return approx.approx_points_quantiles(_lines(spark, folder))


def sample_lines(spark: SparkSession, folder: str, fraction: float = 0.01,
                 seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of distinct player lines."""
    return approx.sample_lines(_lines(spark, folder), fraction, seed)


# ------------------------------------------------------------ table store

def _store(spark: SparkSession, store_root: str | None, label: str):
    from courtside.session import scratch_path
    from courtside.sources.store import TableStore
    return TableStore(spark, store_root or scratch_path(spark, label))


def _seeded_store(spark: SparkSession, folder: str, store_root: str | None, label: str):
    """A store holding the folder's three flat tables, each as a set."""
    from courtside.plans.ingest import FLAT_TABLES
    store = _store(spark, store_root, label)
    store.import_tables(folder, FLAT_TABLES)
    return store


def land_bronze(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Append every kept accepted JSON response to bronze, as a set."""
    store = _store(spark, store_root, "bronze")
    store.append_distinct("bronze", response_log(spark, folder).bronze())
    return store.read("bronze")


def ingest_run(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Ingest every logged run into a store seeded with the folder's stored
    tables; returns the stored player lines afterwards."""
    from courtside.plans.ingest import ingest
    store = _seeded_store(spark, folder, store_root, "ingest")
    ingest(response_log(spark, folder), store)
    return store.read("box_score_lines")


def scheduled_ingest(spark: SparkSession, folder: str, store_root: str | None = None,
                     seasons: list[str] | None = None, start_code: int | None = None) -> DataFrame:
    """Ingest the games after the latest stored one; returns the stored headers."""
    from courtside.plans.ingest import run_ingest
    store = _seeded_store(spark, folder, store_root, "scheduled")
    run_ingest(spark, read_table(spark, folder, "api_responses"), read_table(spark, folder, "ingest_runs"),
               store, seasons, start_code)
    return store.read("game_headers")


def live_ingest(spark: SparkSession, folder: str, store_root: str | None = None, season: str | None = None,
                start_code: int | None = None) -> DataFrame:
    """A whole new run, resumed after the latest stored game: request, log, store and audit.

    The folder's recorded answers stand in for the endpoint; returns the run's requests."""
    from datetime import datetime

    from courtside.plans import live
    store = _seeded_store(spark, folder, store_root, "live")
    season = season or live.default_season(read_table(spark, folder, "ingest_runs"))
    start = start_code or live.start_of_season(spark, store.read("game_headers"), season)
    return live.live_ingest(live.new_run(spark, season, start, datetime.now()), store, live.RecordedAnswers,
                            live.latest_answers(read_table(spark, folder, "api_responses")), wait_seconds=0.0)


def ingest_restart(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Ingest that stops after its comparison rows and is started again; the
    stored player lines end as after one uninterrupted ingest."""
    from courtside.plans.ingest import ingest
    store = _seeded_store(spark, folder, store_root, "restart")
    ingest(response_log(spark, folder), store, steps=("bronze", "failures", "comparisons"))
    ingest(response_log(spark, folder), store)
    return store.read("box_score_lines")


def append_latest_run(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Ingest only the most recent run; returns the stored player lines."""
    from courtside.plans.ingest import ingest, latest_run
    store = _seeded_store(spark, folder, store_root, "latest")
    responses, runs = latest_run(read_table(spark, folder, "api_responses"),
                                 read_table(spark, folder, "ingest_runs"))
    ingest(ResponseLog(responses, runs), store)
    return store.read("box_score_lines")


def rebuild_stored_tables(spark: SparkSession, folder: str,
                          store_root: str | None = None) -> DataFrame:
    """Rebuild the seasons the log covers from the whole log; returns the
    rebuilt player lines."""
    from courtside.plans.ingest import rebuild
    store = _seeded_store(spark, folder, store_root, "rebuild")
    rebuild(response_log(spark, folder), store)
    return store.read("box_score_lines")


def retract_run(spark: SparkSession, folder: str, store_root: str | None = None,
                run: str | None = None) -> DataFrame:
    """Ingest the log, then take a run (default: the latest one) out again; returns the stored player lines."""
    from courtside.plans import ingest as plans
    store = _seeded_store(spark, folder, store_root, "retract")
    run = run or plans.latest_run_stamp(read_table(spark, folder, "ingest_runs"))
    log = response_log(spark, folder).persist_detail()
    try:
        plans.ingest(log, store)
        if run:
            plans.retract_run(log, store, run)
    finally:
        log.unpersist()
    return store.read("box_score_lines")


def publish_from_log(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Ingest the log and refresh the published averages of the seasons that gained lines."""
    from courtside.plans.refresh import TARGET, publish_from_log as publish
    store = _seeded_store(spark, folder, store_root, "publish")
    store.import_tables(folder, [TARGET])
    publish(response_log(spark, folder), store)
    return store.read(TARGET)


def replay_from_start(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the runs with an explicit start code would add."""
    from courtside.plans.ingest import new_replayed_lines, replay_runs
    responses, runs = replay_runs(read_table(spark, folder, "api_responses"),
                                  read_table(spark, folder, "ingest_runs"))
    return new_replayed_lines(ResponseLog(responses, runs), _lines(spark, folder))


def refresh_season_stats(spark: SparkSession, folder: str,
                         store_root: str | None = None) -> DataFrame:
    """Merge freshly computed season averages into the published table."""
    from courtside.plans.refresh import TARGET, refresh_season_stats as refresh
    store = _store(spark, store_root, "season-stats")
    store.import_tables(folder, [TARGET])
    refresh(store, _lines(spark, folder))
    return store.read(TARGET)


def refresh_selected_seasons(spark: SparkSession, folder: str, seasons: list[str] | None = None,
                             store_root: str | None = None) -> DataFrame:
    """Merge fresh averages of the listed seasons (default E2025) only."""
    from courtside.plans.refresh import TARGET, refresh_season_stats as refresh
    store = _store(spark, store_root, "season-stats")
    store.import_tables(folder, [TARGET])
    refresh(store, _lines(spark, folder), seasons or ["E2025"])
    return store.read(TARGET)


def distinct_stored_tables(spark: SparkSession, folder: str,
                           store_root: str | None = None) -> DataFrame:
    """Copy the three flat tables into a store as they are, then rewrite the
    seasons holding exact duplicates; returns the player lines."""
    from courtside.plans.ingest import FLAT_TABLES
    from courtside.plans.refresh import remove_duplicates
    store = _store(spark, store_root, "distinct")
    for name in FLAT_TABLES:
        table = read_table(spark, folder, name)
        store.replace_partitions(name, table)
        remove_duplicates(store, name)
    return store.read("box_score_lines")


def payload_key_census(spark: SparkSession, folder: str) -> DataFrame:
    """How often each payload key is present, null or not an integer."""
    from courtside.operators.census import payload_key_census as census
    return census(read_table(spark, folder, "api_responses"))


# -------------------------------------------------------------- ratings

def opponent_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of teams linked by games, per season."""
    from courtside.operators.ratings import opponent_components as run
    return run(_headers(spark, folder))


def team_margin_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares team ratings from score margins, per season."""
    from courtside.operators.ratings import team_margin_ratings as run
    return run(_headers(spark, folder))


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo rating of every team after each season."""
    from courtside.operators.ratings import team_elo_ratings as run
    return run(_headers(spark, folder))


# --------------------------------------------------------------- models

def player_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Playing-style groups of players from per-game averages."""
    from courtside.operators.models import player_style_clusters as run
    return run(_lines(spark, folder))


def game_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out games scored by a win model over comparison metrics."""
    from courtside.operators.models import game_outcome_model as run
    return run(_comparisons(spark, folder), _headers(spark, folder))


def player_impact_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge-adjusted impact of each player on the score margin, per season."""
    from courtside.operators.models import player_impact_ratings as run
    return run(_lines(spark, folder), _headers(spark, folder))


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the parallel fetch loop over every logged game, each endpoint
    answered with its recorded responses; reproduces the log's requests."""
    from courtside.sources.fetch import replay_log
    return replay_log(read_table(spark, folder, "api_responses"),
                      read_table(spark, folder, "ingest_runs"))
