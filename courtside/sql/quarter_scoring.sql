-- Mean points per quarter per team side and season.
WITH h AS (SELECT DISTINCT * FROM game_headers),
s AS (SELECT season_code, regexp_replace(team_id_a, '^\s+|\s+$', '', 'g') AS team_id, score_quarter_1_a AS q1, score_quarter_2_a AS q2, score_quarter_3_a AS q3, score_quarter_4_a AS q4 FROM h
      UNION ALL
      SELECT season_code, regexp_replace(team_id_b, '^\s+|\s+$', '', 'g'), score_quarter_1_b, score_quarter_2_b, score_quarter_3_b, score_quarter_4_b FROM h)
SELECT season_code, team_id, count(*) AS games, avg(q1) AS q1_average, avg(q2) AS q2_average, avg(q3) AS q3_average, avg(q4) AS q4_average
FROM s WHERE team_id IS NOT NULL GROUP BY ALL
