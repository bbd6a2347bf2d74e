-- Comparison starters/bench points against distinct player lines, for games
-- whose header rows agree on both (non-null) team codes.
WITH hp AS (SELECT DISTINCT game_id, regexp_replace(team_id_a, '^\s+|\s+$', '', 'g') AS ta,
                   regexp_replace(team_id_b, '^\s+|\s+$', '', 'g') AS tb FROM game_headers),
     teams AS (SELECT game_id, any_value(ta) AS ta, any_value(tb) AS tb FROM hp GROUP BY game_id
               HAVING count(*) = 1 AND bool_and(ta IS NOT NULL AND tb IS NOT NULL)),
     d AS (SELECT DISTINCT * FROM box_score_lines),
     s AS (SELECT game_id, regexp_replace(team_id, '^\s+|\s+$', '', 'g') AS team,
                  sum(points) FILTER (WHERE is_starter = 1) AS st,
                  sum(points) FILTER (WHERE is_starter IS NULL OR is_starter <> 1) AS bn
           FROM d GROUP BY ALL),
     c AS (SELECT DISTINCT game_id, points_starters_a, points_bench_a, points_starters_b, points_bench_b FROM team_comparisons)
SELECT c.game_id, c.points_starters_a, c.points_bench_a, c.points_starters_b, c.points_bench_b,
       CAST(coalesce(a.st, 0) AS BIGINT) AS line_starters_a, CAST(coalesce(a.bn, 0) AS BIGINT) AS line_bench_a,
       CAST(coalesce(b.st, 0) AS BIGINT) AS line_starters_b, CAST(coalesce(b.bn, 0) AS BIGINT) AS line_bench_b,
       CASE WHEN c.points_starters_a IS NULL OR c.points_bench_a IS NULL OR c.points_starters_b IS NULL OR c.points_bench_b IS NULL THEN NULL
            ELSE c.points_starters_a = coalesce(a.st, 0) AND c.points_bench_a = coalesce(a.bn, 0)
             AND c.points_starters_b = coalesce(b.st, 0) AND c.points_bench_b = coalesce(b.bn, 0) END AS matches
FROM c JOIN teams t USING (game_id)
LEFT JOIN s a ON a.game_id = c.game_id AND a.team = t.ta
LEFT JOIN s b ON b.game_id = c.game_id AND b.team = t.tb
