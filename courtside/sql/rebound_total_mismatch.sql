-- Distinct lines whose total rebounds are not offensive plus defensive.
WITH d AS (SELECT DISTINCT * FROM box_score_lines)
SELECT game_player_id, season_code, offensive_rebounds, defensive_rebounds, total_rebounds,
       total_rebounds - offensive_rebounds - defensive_rebounds AS gap
FROM d
WHERE (offensive_rebounds IS NOT NULL AND defensive_rebounds IS NOT NULL AND total_rebounds IS NOT NULL
       AND total_rebounds <> offensive_rebounds + defensive_rebounds)
   OR ((offensive_rebounds IS NULL)::INT + (defensive_rebounds IS NULL)::INT + (total_rebounds IS NULL)::INT BETWEEN 1 AND 2)
