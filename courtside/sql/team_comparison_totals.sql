-- Season totals of comparison metrics per team, teams from agreeing headers.
WITH hp AS (SELECT DISTINCT game_id, regexp_replace(team_id_a, '^\s+|\s+$', '', 'g') AS ta,
                   regexp_replace(team_id_b, '^\s+|\s+$', '', 'g') AS tb FROM game_headers),
     teams AS (SELECT game_id, any_value(ta) AS ta, any_value(tb) AS tb FROM hp GROUP BY game_id
               HAVING count(*) = 1 AND bool_and(ta IS NOT NULL AND tb IS NOT NULL)),
     c AS (SELECT DISTINCT * FROM team_comparisons),
     s AS (SELECT c.season_code, t.ta AS team_id, defensive_rebounds_a AS dr, offensive_rebounds_a AS orb, turnovers_starters_a AS ts, turnovers_bench_a AS tb_,
                  steals_starters_a AS ss, steals_bench_a AS sb, assists_starters_a AS ast, assists_bench_a AS ab, points_starters_a AS ps, points_bench_a AS pb
           FROM c JOIN teams t USING (game_id)
           UNION ALL
           SELECT c.season_code, t.tb, defensive_rebounds_b, offensive_rebounds_b, turnovers_starters_b, turnovers_bench_b,
                  steals_starters_b, steals_bench_b, assists_starters_b, assists_bench_b, points_starters_b, points_bench_b
           FROM c JOIN teams t USING (game_id))
SELECT season_code, team_id, count(*) AS games,
       CAST(sum(dr) AS BIGINT) AS defensive_rebounds, CAST(sum(orb) AS BIGINT) AS offensive_rebounds,
       CAST(sum(ts) AS BIGINT) AS turnovers_starters, CAST(sum(tb_) AS BIGINT) AS turnovers_bench,
       CAST(sum(ss) AS BIGINT) AS steals_starters, CAST(sum(sb) AS BIGINT) AS steals_bench,
       CAST(sum(ast) AS BIGINT) AS assists_starters, CAST(sum(ab) AS BIGINT) AS assists_bench,
       CAST(sum(ps) AS BIGINT) AS points_starters, CAST(sum(pb) AS BIGINT) AS points_bench
FROM s GROUP BY ALL
