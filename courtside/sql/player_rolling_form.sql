-- Five-line rolling scoring average per player and season.
WITH d AS (SELECT DISTINCT * FROM box_score_lines WHERE is_playing = 1 AND points IS NOT NULL),
c AS (SELECT *, CASE WHEN regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+') THEN CAST(split_part(game_id, '_', 2) AS BIGINT) END AS game_code FROM d)
SELECT player_id, season_code, game_player_id, game_code, points,
       row_number() OVER w AS games_so_far,
       avg(points) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_points
FROM c
WINDOW w AS (PARTITION BY player_id, season_code ORDER BY game_code NULLS LAST, points, game_player_id, game_id, game,
             round, phase, is_starter, is_playing, team_id, dorsal, player, minutes, two_points_made,
             two_points_attempted, three_points_made, three_points_attempted, free_throws_made, free_throws_attempted,
             offensive_rebounds, defensive_rebounds, total_rebounds, assists, steals, turnovers, blocks_favour,
             blocks_against, fouls_committed, fouls_received, valuation, plus_minus)
