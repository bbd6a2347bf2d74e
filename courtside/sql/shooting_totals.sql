-- Shot totals and ratio-of-totals accuracy per player, season and phase.
WITH d AS (SELECT DISTINCT * FROM box_score_lines),
a AS (
  SELECT player_id, season_code, phase,
    CAST(coalesce(sum(two_points_made) FILTER (WHERE two_points_made IS NOT NULL AND two_points_attempted IS NOT NULL), 0) AS BIGINT) AS two_points_made,
    CAST(coalesce(sum(two_points_attempted) FILTER (WHERE two_points_made IS NOT NULL AND two_points_attempted IS NOT NULL), 0) AS BIGINT) AS two_points_attempted,
    CAST(coalesce(sum(three_points_made) FILTER (WHERE three_points_made IS NOT NULL AND three_points_attempted IS NOT NULL), 0) AS BIGINT) AS three_points_made,
    CAST(coalesce(sum(three_points_attempted) FILTER (WHERE three_points_made IS NOT NULL AND three_points_attempted IS NOT NULL), 0) AS BIGINT) AS three_points_attempted,
    CAST(coalesce(sum(free_throws_made) FILTER (WHERE free_throws_made IS NOT NULL AND free_throws_attempted IS NOT NULL), 0) AS BIGINT) AS free_throws_made,
    CAST(coalesce(sum(free_throws_attempted) FILTER (WHERE free_throws_made IS NOT NULL AND free_throws_attempted IS NOT NULL), 0) AS BIGINT) AS free_throws_attempted
  FROM d GROUP BY ALL)
SELECT player_id, season_code, phase,
  two_points_made, two_points_attempted, CASE WHEN two_points_attempted <> 0 THEN two_points_made / two_points_attempted END AS two_points_percentage,
  three_points_made, three_points_attempted, CASE WHEN three_points_attempted <> 0 THEN three_points_made / three_points_attempted END AS three_points_percentage,
  free_throws_made, free_throws_attempted, CASE WHEN free_throws_attempted <> 0 THEN free_throws_made / free_throws_attempted END AS free_throw_percentage
FROM a
