-- Stored games whose date belongs to another season than their code.
SELECT DISTINCT game_id, date, season_code,
       'E' || CAST(CASE WHEN month(date) >= 9 THEN year(date) ELSE year(date) - 1 END AS VARCHAR) AS derived_season
FROM game_headers
WHERE date IS NOT NULL
  AND season_code IS DISTINCT FROM 'E' || CAST(CASE WHEN month(date) >= 9 THEN year(date) ELSE year(date) - 1 END AS VARCHAR)
