-- Running Final Four and failure counts per run and season, and the cut-off.
-- uses: response_log_all
-- uses: response_log_base
SELECT run_stamp, season_code, game_code, final_four_before, failures_before, kept FROM cut2
