-- Accepted box scores and comparisons without a valid header in their attempt.
-- uses: response_log_all
-- uses: response_log_base
SELECT run_stamp, season_code, game_code, api, header_status,
       CASE WHEN NOT has_header_row THEN 'missing' WHEN NOT header_json THEN 'not_json' ELSE 'invalid' END AS header_problem
FROM detail WHERE api IN ('Boxscore', 'Comparison') AND is_json AND NOT header_ok
