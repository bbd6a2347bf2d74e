-- Playing time per player and season from M:SS / MM:SS texts.
WITH d AS (SELECT DISTINCT * FROM box_score_lines),
s AS (SELECT *, CASE WHEN regexp_full_match(minutes, '[0-9]{1,2}:[0-5][0-9]')
                     THEN CAST(split_part(minutes, ':', 1) AS BIGINT) * 60 + CAST(split_part(minutes, ':', 2) AS BIGINT) END AS secs
      FROM d)
SELECT player_id, season_code, count(*) AS lines, count(secs) AS timed_lines,
       CAST(coalesce(sum(secs), 0) AS BIGINT) AS total_seconds,
       CASE WHEN count(secs) > 0 THEN sum(secs) / count(secs) END AS average_seconds,
       count(*) FILTER (WHERE minutes IS NOT NULL AND secs IS NULL) AS unreadable
FROM s GROUP BY player_id, season_code
