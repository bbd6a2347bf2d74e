-- One audit record per run and season that has log rows.
-- uses: response_log_all
-- uses: response_log_base
, b AS (SELECT *, CASE WHEN starts_with(label, 'Reg') THEN 'RegularSeason'
            WHEN starts_with(label, 'Last32') THEN 'Top32'
            WHEN starts_with(label, 'Top') OR starts_with(label, 'Last16') OR starts_with(label, 'Eight') THEN 'Top16'
            WHEN starts_with(label, 'Play') THEN 'Playoff'
            WHEN starts_with(label, 'FinalFour') THEN 'FinalFour'
            WHEN starts_with(label, 'Quarter') THEN 'QuarterFinals'
            WHEN starts_with(label, 'Semi') THEN 'SemiFinals'
            WHEN starts_with(label, 'Finals') THEN 'Finals' END AS bucket FROM detail),
per_run AS (
  SELECT run_stamp, season_code,
       count(DISTINCT game_code) FILTER (WHERE hv AND kept) AS total_number_of_games,
       count(DISTINCT game_code) FILTER (WHERE hv AND kept AND bucket = 'RegularSeason') AS number_of_regular_season_games,
       count(DISTINCT game_code) FILTER (WHERE hv AND kept AND bucket = 'Top32') AS number_of_top32_games,
       count(DISTINCT game_code) FILTER (WHERE hv AND kept AND bucket = 'Top16') AS number_of_top16_games,
       count(DISTINCT game_code) FILTER (WHERE hv AND kept AND bucket = 'Playoff') AS number_of_playoff_games,
       count(DISTINCT game_code) FILTER (WHERE hv AND kept AND bucket = 'FinalFour') AS number_of_final_four_games,
       count(DISTINCT game_code) FILTER (WHERE hv AND kept AND bucket = 'QuarterFinals') AS number_of_quarter_finals_games,
       count(DISTINCT game_code) FILTER (WHERE hv AND kept AND bucket = 'SemiFinals') AS number_of_semi_finals_games,
       count(DISTINCT game_code) FILTER (WHERE hv AND kept AND bucket = 'Finals') AS number_of_finals_games,
       count(reason) FILTER (WHERE kept) AS number_of_failed_extractions,
       max(game_code) FILTER (WHERE kept) AS game_code_counter,
       max(fetched_at) FILTER (WHERE kept) AS last_fetched_at,
       list({'phase': label, 'url': url} ORDER BY game_code) FILTER (WHERE hv AND kept AND bucket IS NULL) AS unknown_phase
  FROM b GROUP BY ALL),
requested AS (SELECT run_stamp, season_code, min(game_code) AS first_requested FROM log GROUP BY ALL),
runs AS (SELECT DISTINCT ON (run_stamp, season_code) * FROM runs_source)
SELECT r.run_stamp, r.season_code, r.competition,
       coalesce(p.total_number_of_games, 0) AS total_number_of_games,
       coalesce(p.number_of_regular_season_games, 0) AS number_of_regular_season_games,
       coalesce(p.number_of_top32_games, 0) AS number_of_top32_games,
       coalesce(p.number_of_top16_games, 0) AS number_of_top16_games,
       coalesce(p.number_of_playoff_games, 0) AS number_of_playoff_games,
       coalesce(p.number_of_final_four_games, 0) AS number_of_final_four_games,
       coalesce(p.number_of_quarter_finals_games, 0) AS number_of_quarter_finals_games,
       coalesce(p.number_of_semi_finals_games, 0) AS number_of_semi_finals_games,
       coalesce(p.number_of_finals_games, 0) AS number_of_finals_games,
       coalesce(p.number_of_failed_extractions, 0) AS number_of_failed_extractions,
       r.failed_extractions_limit AS limit_of_failed_extractions,
       p.game_code_counter,
       coalesce(r.game_code_start, q.first_requested) AS game_code_start,
       coalesce(p.unknown_phase, []) AS unknown_phase,
       CAST(round_even((epoch_us(p.last_fetched_at) - epoch_us(r.started_at)) / 60000000.0, 1) AS VARCHAR) || ' minutes' AS time_counter
FROM runs r JOIN requested q USING (run_stamp, season_code)
LEFT JOIN per_run p USING (run_stamp, season_code)
