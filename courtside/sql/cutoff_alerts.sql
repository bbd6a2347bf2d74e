-- The kept game at which each run and season reached its cut-off, and why.
-- uses: response_log_all
-- uses: response_log_base
, hits AS (SELECT run_stamp, season_code, game_code AS stop_game_code,
                  CASE WHEN final_four_before + ff >= 4 AND failures_before + failures > lim THEN 'both'
                       WHEN final_four_before + ff >= 4 THEN 'final_four' ELSE 'failures' END AS reason,
                  final_four_before + ff AS final_four, failures_before + failures AS failures
           FROM cut2 WHERE kept AND (final_four_before + ff >= 4 OR failures_before + failures > lim))
SELECT * FROM hits h WHERE stop_game_code = (SELECT min(stop_game_code) FROM hits x
                                             WHERE x.run_stamp = h.run_stamp AND x.season_code = h.season_code)
