-- Distinct games and date range per referee and season, any referee slot.
WITH r AS (SELECT season_code, game_id, date, regexp_replace(referee_1, '^\s+|\s+$', '', 'g') AS referee FROM game_headers
           UNION ALL SELECT season_code, game_id, date, regexp_replace(referee_2, '^\s+|\s+$', '', 'g') FROM game_headers
           UNION ALL SELECT season_code, game_id, date, regexp_replace(referee_3, '^\s+|\s+$', '', 'g') FROM game_headers)
SELECT season_code, referee, count(DISTINCT game_id) AS games, min(date) AS first_date, max(date) AS last_date
FROM r WHERE referee IS NOT NULL AND referee <> '' GROUP BY ALL
