-- Header scores against summed points of the distinct player lines per team.
WITH h AS (SELECT DISTINCT game_id, team_id_a, team_id_b, score_a, score_b FROM game_headers),
     d AS (SELECT DISTINCT * FROM box_score_lines),
     per_team AS (SELECT game_id, regexp_replace(team_id, '^\s+|\s+$', '', 'g') AS team, sum(points) AS pts FROM d GROUP BY ALL),
     per_game AS (SELECT game_id, count(*) AS lines FROM d GROUP BY game_id)
SELECT h.game_id, h.team_id_a, h.team_id_b, h.score_a, h.score_b,
       CAST(coalesce(a.pts, 0) AS BIGINT) AS points_a, CAST(coalesce(b.pts, 0) AS BIGINT) AS points_b,
       coalesce(g.lines, 0) AS lines,
       CASE WHEN h.score_a IS NULL OR h.score_b IS NULL OR h.team_id_a IS NULL OR h.team_id_b IS NULL THEN NULL
            ELSE h.score_a = coalesce(a.pts, 0) AND h.score_b = coalesce(b.pts, 0) END AS matches
FROM h
LEFT JOIN per_team a ON a.game_id = h.game_id AND a.team = regexp_replace(h.team_id_a, '^\s+|\s+$', '', 'g')
LEFT JOIN per_team b ON b.game_id = h.game_id AND b.team = regexp_replace(h.team_id_b, '^\s+|\s+$', '', 'g')
LEFT JOIN per_game g ON g.game_id = h.game_id
