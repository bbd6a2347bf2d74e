-- Failure counts per run and season, by reason.
-- uses: response_log_all
-- uses: response_log_base
SELECT run_stamp, season_code,
       count(reason) FILTER (WHERE kept) AS failed_requests,
       count(DISTINCT game_code) FILTER (WHERE kept AND reason IS NOT NULL) AS failed_games,
       count(*) FILTER (WHERE kept AND reason = 'not_json') AS not_json,
       count(*) FILTER (WHERE kept AND reason = 'bad_header') AS bad_header,
       count(*) FILTER (WHERE kept AND reason = 'no_context') AS no_context,
       count(*) FILTER (WHERE kept AND reason = 'bad_comparison') AS bad_comparison,
       count(*) FILTER (WHERE kept AND reason = 'bad_boxscore') AS bad_boxscore
FROM detail GROUP BY ALL
