-- Career totals per player over distinct lines.
WITH d AS (SELECT DISTINCT * FROM box_score_lines)
SELECT player_id, count(DISTINCT season_code) AS seasons,
       count(DISTINCT game_id) FILTER (WHERE is_playing = 1) AS games_played,
       count(*) AS lines, CAST(coalesce(sum(points), 0) AS BIGINT) AS points,
       CAST(coalesce(sum(total_rebounds), 0) AS BIGINT) AS total_rebounds,
       CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists,
       min(season_code) AS first_season, max(season_code) AS last_season
FROM d GROUP BY player_id
