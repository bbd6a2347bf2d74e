-- Valid kept headers whose phase label matches no bucket.
-- uses: response_log_all
-- uses: response_log_base
SELECT run_stamp, season_code, game_code, label AS phase_label, url
FROM detail WHERE hv AND kept AND (CASE WHEN starts_with(label, 'Reg') THEN 'RegularSeason'
            WHEN starts_with(label, 'Last32') THEN 'Top32'
            WHEN starts_with(label, 'Top') OR starts_with(label, 'Last16') OR starts_with(label, 'Eight') THEN 'Top16'
            WHEN starts_with(label, 'Play') THEN 'Playoff'
            WHEN starts_with(label, 'FinalFour') THEN 'FinalFour'
            WHEN starts_with(label, 'Quarter') THEN 'QuarterFinals'
            WHEN starts_with(label, 'Semi') THEN 'SemiFinals'
            WHEN starts_with(label, 'Finals') THEN 'Finals' END) IS NULL
