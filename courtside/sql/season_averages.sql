-- Regular-season averages per player and season, rounded half up to 2 places.
-- uses: season_lines_all
-- uses: season_averages_steps
SELECT * FROM fresh
