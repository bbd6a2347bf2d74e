-- Failed requests of accepted attempts within the cut-off.
-- uses: response_log_all
-- uses: response_log_base
SELECT run_stamp, season_code, game_code, api, url, status_code, reason
FROM detail WHERE kept AND reason IS NOT NULL
