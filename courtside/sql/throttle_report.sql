-- Throttling and transport errors per run and season.
-- uses: response_log_all
-- uses: response_log_base
SELECT run_stamp, season_code, count(*) AS games, CAST(sum(spoiled_attempts) AS BIGINT) AS spoiled_attempts,
       CAST(sum(throttled) AS BIGINT) AS throttled, CAST(sum(transport_errors) AS BIGINT) AS transport_errors,
       count(*) FILTER (WHERE accepted_attempt IS NULL) AS pending_games,
       arg_min(game_code, (-spoiled_attempts, game_code)) FILTER (WHERE spoiled_attempts > 0) AS worst_game,
       coalesce(max(spoiled_attempts), 0) AS worst_game_spoiled
FROM games GROUP BY ALL
