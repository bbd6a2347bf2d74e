-- Games without an accepted attempt; the smallest per run and season flagged.
-- uses: response_log_all
-- uses: response_log_base
SELECT run_stamp, season_code, game_code, attempts, last_fetched_at,
       game_code = min(game_code) OVER (PARTITION BY run_stamp, season_code) AS first_pending
FROM games WHERE accepted_attempt IS NULL
