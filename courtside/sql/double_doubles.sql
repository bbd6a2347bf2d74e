-- Double- and triple-doubles per player and season over distinct lines.
WITH d AS (SELECT DISTINCT * FROM box_score_lines),
t AS (SELECT player_id, season_code,
             coalesce((points >= 10)::INT, 0) + coalesce((total_rebounds >= 10)::INT, 0)
             + coalesce((assists >= 10)::INT, 0) + coalesce((steals >= 10)::INT, 0)
             + coalesce((blocks_favour >= 10)::INT, 0) AS tens
      FROM d)
SELECT player_id, season_code, count(*) AS lines,
       count(*) FILTER (WHERE tens >= 2) AS double_doubles, count(*) FILTER (WHERE tens >= 3) AS triple_doubles
FROM t GROUP BY player_id, season_code
