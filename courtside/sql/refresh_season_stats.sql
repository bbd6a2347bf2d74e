-- Published season stats after merging fresh averages: fresh rows replace
-- matched keys and add new ones; other published rows stay.
-- uses: season_lines_all
-- uses: season_averages_steps
SELECT t.* FROM player_season_stats t
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.player_id = t.player_id AND f.season_code = t.season_code)
UNION ALL
SELECT * FROM fresh
