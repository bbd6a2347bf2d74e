-- Top ten regular-season points averages per season among players with at
-- least five regular-season games played.
WITH d AS (SELECT DISTINCT * FROM box_score_lines WHERE phase = 'REGULARSEASON'),
c AS (SELECT *, CASE WHEN regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+') THEN CAST(split_part(game_id, '_', 2) AS BIGINT) END AS code FROM d),
a AS (SELECT player_id, season_code,
             (min({'c': coalesce(code, 4611686018427387904), 'p': player}) FILTER (WHERE player IS NOT NULL)).p AS player,
             CASE WHEN count(points) > 0 THEN CAST((200 * sum(points) + count(points)) // (2 * count(points)) AS DOUBLE) / 100 END AS points_average,
             count(DISTINCT game_id) FILTER (WHERE is_playing = 1) AS games
      FROM c GROUP BY player_id, season_code),
r AS (SELECT *, row_number() OVER (PARTITION BY season_code ORDER BY points_average DESC NULLS LAST, player_id) AS rank
      FROM a WHERE games >= 5)
SELECT season_code, CAST(rank AS INTEGER) AS rank, player_id, player, points_average, games FROM r WHERE rank <= 10
