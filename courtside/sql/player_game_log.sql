-- Distinct player lines with seconds played and the agreed header date.
WITH d AS (SELECT DISTINCT * FROM box_score_lines),
dt AS (SELECT game_id, CASE WHEN min(date) = max(date) THEN min(date) END AS date FROM game_headers GROUP BY game_id)
SELECT d.game_player_id, d.player_id, d.game_id, d.season_code,
       CASE WHEN regexp_full_match(split_part(d.game_id, '_', 2), '[+-]?[0-9]+') THEN CAST(split_part(d.game_id, '_', 2) AS BIGINT) END AS game_code,
       dt.date,
       CASE WHEN regexp_full_match(d.minutes, '[0-9]{1,2}:[0-5][0-9]')
            THEN CAST(split_part(d.minutes, ':', 1) AS BIGINT) * 60 + CAST(split_part(d.minutes, ':', 2) AS BIGINT) END AS seconds,
       d.points, d.team_id
FROM d LEFT JOIN dt USING (game_id)
