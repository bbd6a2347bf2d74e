-- Per team lines of players who played for two or more teams in a season.
WITH d AS (SELECT DISTINCT * FROM box_score_lines),
t AS (SELECT player_id, season_code, regexp_replace(team_id, '^\s+|\s+$', '', 'g') AS team_id,
             CASE WHEN regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+') THEN CAST(split_part(game_id, '_', 2) AS BIGINT) END AS code
      FROM d WHERE team_id IS NOT NULL),
p AS (SELECT player_id, season_code, team_id, count(*) AS lines, min(code) AS first_game_code, max(code) AS last_game_code
      FROM t GROUP BY ALL)
SELECT * FROM p WHERE (player_id, season_code) IN (
    SELECT (player_id, season_code) FROM p GROUP BY player_id, season_code HAVING count(*) >= 2)
