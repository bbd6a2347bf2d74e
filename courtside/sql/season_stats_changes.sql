-- Per key of published or fresh season stats: insert, keep, same or update.
WITH t AS (SELECT * FROM player_season_stats),
lines AS (SELECT DISTINCT * FROM box_score_lines WHERE phase = 'REGULARSEASON'),
coded AS (SELECT *, CASE WHEN regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+') THEN CAST(split_part(game_id, '_', 2) AS BIGINT) END AS code,
                 CAST('10000000000000000000000000000' AS HUGEINT) AS u FROM lines),
ratios AS (SELECT *, CASE WHEN two_points_attempted > 0 AND two_points_made IS NOT NULL THEN (two_points_made * u) // two_points_attempted END AS r2,
                  CASE WHEN three_points_attempted > 0 AND three_points_made IS NOT NULL THEN (three_points_made * u) // three_points_attempted END AS r3,
                  CASE WHEN free_throws_attempted > 0 AND free_throws_made IS NOT NULL THEN (free_throws_made * u) // free_throws_attempted END AS rf,
                  offensive_rebounds + defensive_rebounds AS reb FROM coded),
g AS (SELECT player_id, season_code,
             (min({'c': coalesce(code, 4611686018427387904), 'p': player}) FILTER (WHERE player IS NOT NULL)).p AS player,
             sum(points) AS s1, count(points) AS n1, sum(offensive_rebounds) AS s2, count(offensive_rebounds) AS n2,
             sum(defensive_rebounds) AS s3, count(defensive_rebounds) AS n3, sum(reb) AS s4, count(reb) AS n4,
             sum(assists) AS s5, count(assists) AS n5, sum(steals) AS s6, count(steals) AS n6,
             sum(r2) AS q2, count(r2) AS m2, sum(r3) AS q3, count(r3) AS m3, sum(rf) AS qf, count(rf) AS mf, any_value(u) AS u
      FROM ratios GROUP BY player_id, season_code),
f AS (SELECT player_id, season_code, player,
             CASE WHEN n1 > 0 THEN CAST((200 * s1 + n1) // (2 * n1) AS DOUBLE) / 100 END AS points_average,
             CASE WHEN m2 > 0 THEN CAST((200 * q2 + 200 * m2 + m2 * u) // (2 * m2 * u) AS DOUBLE) / 100 END AS two_points_percentage,
             CASE WHEN m3 > 0 THEN CAST((200 * q3 + 200 * m3 + m3 * u) // (2 * m3 * u) AS DOUBLE) / 100 END AS three_points_percentage,
             CASE WHEN mf > 0 THEN CAST((200 * qf + 200 * mf + mf * u) // (2 * mf * u) AS DOUBLE) / 100 END AS free_throw_percentage,
             CASE WHEN n2 > 0 THEN CAST((200 * s2 + n2) // (2 * n2) AS DOUBLE) / 100 END AS average_offensive_rebounds,
             CASE WHEN n3 > 0 THEN CAST((200 * s3 + n3) // (2 * n3) AS DOUBLE) / 100 END AS average_defensive_rebounds,
             CASE WHEN n4 > 0 THEN CAST((200 * s4 + n4) // (2 * n4) AS DOUBLE) / 100 END AS average_total_rebounds,
             CASE WHEN n5 > 0 THEN CAST((200 * s5 + n5) // (2 * n5) AS DOUBLE) / 100 END AS average_assists,
             CASE WHEN n6 > 0 THEN CAST((200 * s6 + n6) // (2 * n6) AS DOUBLE) / 100 END AS average_steals
      FROM g),
j AS (SELECT coalesce(t.player_id, f.player_id) AS player_id, coalesce(t.season_code, f.season_code) AS season_code,
             t.player_id IS NOT NULL AS in_t, f.player_id IS NOT NULL AS in_f,
             [CASE WHEN t.player IS DISTINCT FROM f.player THEN 'player' END,
              CASE WHEN round(t.points_average, 2) IS DISTINCT FROM round(f.points_average, 2) THEN 'points_average' END,
              CASE WHEN round(t.two_points_percentage, 2) IS DISTINCT FROM round(f.two_points_percentage, 2) THEN 'two_points_percentage' END,
              CASE WHEN round(t.three_points_percentage, 2) IS DISTINCT FROM round(f.three_points_percentage, 2) THEN 'three_points_percentage' END,
              CASE WHEN round(t.free_throw_percentage, 2) IS DISTINCT FROM round(f.free_throw_percentage, 2) THEN 'free_throw_percentage' END,
              CASE WHEN round(t.average_offensive_rebounds, 2) IS DISTINCT FROM round(f.average_offensive_rebounds, 2) THEN 'average_offensive_rebounds' END,
              CASE WHEN round(t.average_defensive_rebounds, 2) IS DISTINCT FROM round(f.average_defensive_rebounds, 2) THEN 'average_defensive_rebounds' END,
              CASE WHEN round(t.average_total_rebounds, 2) IS DISTINCT FROM round(f.average_total_rebounds, 2) THEN 'average_total_rebounds' END,
              CASE WHEN round(t.average_assists, 2) IS DISTINCT FROM round(f.average_assists, 2) THEN 'average_assists' END,
              CASE WHEN round(t.average_steals, 2) IS DISTINCT FROM round(f.average_steals, 2) THEN 'average_steals' END] AS diffs
      FROM t FULL OUTER JOIN f ON t.player_id = f.player_id AND t.season_code = f.season_code)
SELECT player_id, season_code,
       CASE WHEN in_f AND NOT in_t THEN 'insert' WHEN in_t AND NOT in_f THEN 'keep'
            WHEN len(list_filter(diffs, lambda x: x IS NOT NULL)) = 0 THEN 'same' ELSE 'update' END AS change,
       CASE WHEN in_t AND in_f AND len(list_filter(diffs, lambda x: x IS NOT NULL)) > 0 THEN list_filter(diffs, lambda x: x IS NOT NULL)
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
