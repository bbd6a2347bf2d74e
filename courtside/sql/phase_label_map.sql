-- Raw phase texts of valid accepted headers with label, stored phase and bucket.
-- uses: response_log_all
-- uses: response_log_base
SELECT j->>'Phase' AS raw_phase, any_value(label) AS label, upper(any_value(label)) AS stored_phase,
       any_value(CASE WHEN starts_with(label, 'Reg') THEN 'RegularSeason'
            WHEN starts_with(label, 'Last32') THEN 'Top32'
            WHEN starts_with(label, 'Top') OR starts_with(label, 'Last16') OR starts_with(label, 'Eight') THEN 'Top16'
            WHEN starts_with(label, 'Play') THEN 'Playoff'
            WHEN starts_with(label, 'FinalFour') THEN 'FinalFour'
            WHEN starts_with(label, 'Quarter') THEN 'QuarterFinals'
            WHEN starts_with(label, 'Semi') THEN 'SemiFinals'
            WHEN starts_with(label, 'Finals') THEN 'Finals' END) AS bucket, count(*) AS headers
FROM detail WHERE hv GROUP BY 1
