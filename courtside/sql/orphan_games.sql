-- Games held by some but not all of the three stored tables.
WITH h AS (SELECT DISTINCT game_id FROM game_headers),
     c AS (SELECT DISTINCT game_id FROM team_comparisons),
     l AS (SELECT DISTINCT game_id FROM box_score_lines),
     a AS (SELECT game_id FROM h UNION SELECT game_id FROM c UNION SELECT game_id FROM l)
SELECT a.game_id, split_part(a.game_id, '_', 1) AS season_code,
       h.game_id IS NOT NULL AS in_headers, c.game_id IS NOT NULL AS in_comparisons,
       l.game_id IS NOT NULL AS in_lines
FROM a LEFT JOIN h USING (game_id) LEFT JOIN c USING (game_id) LEFT JOIN l USING (game_id)
WHERE h.game_id IS NULL OR c.game_id IS NULL OR l.game_id IS NULL
