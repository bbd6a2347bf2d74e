-- Wins and losses per coach side and season, with the teams coached.
WITH h AS (SELECT DISTINCT * FROM game_headers),
s AS (SELECT season_code, regexp_replace(coach_a, '^\s+|\s+$', '', 'g') AS coach, regexp_replace(team_id_a, '^\s+|\s+$', '', 'g') AS team, score_a AS f, score_b AS o FROM h
      UNION ALL
      SELECT season_code, regexp_replace(coach_b, '^\s+|\s+$', '', 'g'), regexp_replace(team_id_b, '^\s+|\s+$', '', 'g'), score_b, score_a FROM h)
SELECT season_code, coach, count(*) AS games, count(*) FILTER (WHERE f > o) AS wins, count(*) FILTER (WHERE f < o) AS losses,
       coalesce(list_sort(list_distinct(list(team) FILTER (WHERE team IS NOT NULL))), []) AS teams
FROM s WHERE coach IS NOT NULL AND f IS NOT NULL AND o IS NOT NULL GROUP BY ALL
