-- First unspoiled attempt per run, season and game.
-- uses: response_log_all
-- uses: response_log_base
SELECT run_stamp, season_code, g.game_code, attempts, spoiled_attempts, accepted_attempt,
       coalesce((SELECT a.requests FROM att a WHERE a.run_stamp = g.run_stamp AND a.season_code = g.season_code
                 AND a.game_code = g.game_code AND a.attempt = g.accepted_attempt), 0) AS requests
FROM games g
