-- Shared steps of the season averages over source_lines: plain means from
-- integer sums and counts; the mean of per-game ratios is summed from
-- floor(made * 10^28 / attempted) and compensated for the floors.
lines AS (
    SELECT DISTINCT * FROM source_lines WHERE phase = 'REGULARSEASON'
), coded AS (
    SELECT *,
           CASE WHEN regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+')
                THEN CAST(split_part(game_id, '_', 2) AS BIGINT) END AS code,
           CAST('10000000000000000000000000000' AS HUGEINT) AS u
    FROM lines
), ratios AS (
    SELECT *,
           CASE WHEN two_points_attempted > 0 AND two_points_made IS NOT NULL
                THEN (two_points_made * u) // two_points_attempted END AS r2,
           CASE WHEN three_points_attempted > 0 AND three_points_made IS NOT NULL
                THEN (three_points_made * u) // three_points_attempted END AS r3,
           CASE WHEN free_throws_attempted > 0 AND free_throws_made IS NOT NULL
                THEN (free_throws_made * u) // free_throws_attempted END AS rf,
           offensive_rebounds + defensive_rebounds AS reb
    FROM coded
), agg AS (
    SELECT player_id, season_code,
           min({'c': coalesce(code, 4611686018427387904), 'p': player})
               FILTER (WHERE player IS NOT NULL) AS name,
           sum(points) AS s_pts, count(points) AS n_pts,
           sum(offensive_rebounds) AS s_or, count(offensive_rebounds) AS n_or,
           sum(defensive_rebounds) AS s_dr, count(defensive_rebounds) AS n_dr,
           sum(reb) AS s_tr, count(reb) AS n_tr,
           sum(assists) AS s_as, count(assists) AS n_as,
           sum(steals) AS s_st, count(steals) AS n_st,
           sum(r2) AS s_r2, count(r2) AS n_r2,
           sum(r3) AS s_r3, count(r3) AS n_r3,
           sum(rf) AS s_rf, count(rf) AS n_rf,
           any_value(u) AS u
    FROM ratios GROUP BY player_id, season_code
), fresh AS (SELECT player_id, name.p AS player, season_code,
       CASE WHEN n_pts > 0 THEN CAST((200 * s_pts + n_pts) // (2 * n_pts) AS DOUBLE) / 100 END AS points_average,
       CASE WHEN n_r2 > 0 THEN CAST((200 * s_r2 + 200 * n_r2 + n_r2 * u) // (2 * n_r2 * u) AS DOUBLE) / 100 END AS two_points_percentage,
       CASE WHEN n_r3 > 0 THEN CAST((200 * s_r3 + 200 * n_r3 + n_r3 * u) // (2 * n_r3 * u) AS DOUBLE) / 100 END AS three_points_percentage,
       CASE WHEN n_rf > 0 THEN CAST((200 * s_rf + 200 * n_rf + n_rf * u) // (2 * n_rf * u) AS DOUBLE) / 100 END AS free_throw_percentage,
       CASE WHEN n_or > 0 THEN CAST((200 * s_or + n_or) // (2 * n_or) AS DOUBLE) / 100 END AS average_offensive_rebounds,
       CASE WHEN n_dr > 0 THEN CAST((200 * s_dr + n_dr) // (2 * n_dr) AS DOUBLE) / 100 END AS average_defensive_rebounds,
       CASE WHEN n_tr > 0 THEN CAST((200 * s_tr + n_tr) // (2 * n_tr) AS DOUBLE) / 100 END AS average_total_rebounds,
       CASE WHEN n_as > 0 THEN CAST((200 * s_as + n_as) // (2 * n_as) AS DOUBLE) / 100 END AS average_assists,
       CASE WHEN n_st > 0 THEN CAST((200 * s_st + n_st) // (2 * n_st) AS DOUBLE) / 100 END AS average_steals
FROM agg
)
