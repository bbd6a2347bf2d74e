-- Wins, losses and points per team side, season and phase.
WITH h AS (SELECT DISTINCT * FROM game_headers),
s AS (SELECT season_code, phase, regexp_replace(team_id_a, '^\s+|\s+$', '', 'g') AS team_id, score_a AS f, score_b AS o FROM h
      UNION ALL
      SELECT season_code, phase, regexp_replace(team_id_b, '^\s+|\s+$', '', 'g'), score_b, score_a FROM h)
SELECT season_code, phase, team_id, count(*) AS games, count(*) FILTER (WHERE f > o) AS wins,
       count(*) FILTER (WHERE f < o) AS losses, CAST(sum(f) AS BIGINT) AS points_for, CAST(sum(o) AS BIGINT) AS points_against
FROM s WHERE team_id IS NOT NULL AND f IS NOT NULL AND o IS NOT NULL GROUP BY ALL
