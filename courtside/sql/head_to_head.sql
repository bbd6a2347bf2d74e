-- Results per unordered pair of teams and season.
WITH h AS (SELECT DISTINCT * FROM game_headers),
t AS (SELECT season_code, regexp_replace(team_id_a, '^\s+|\s+$', '', 'g') AS a, regexp_replace(team_id_b, '^\s+|\s+$', '', 'g') AS b, score_a, score_b FROM h),
p AS (SELECT season_code, least(a, b) AS team_1, greatest(a, b) AS team_2,
             CASE WHEN a < b THEN score_a ELSE score_b END AS s1, CASE WHEN a < b THEN score_b ELSE score_a END AS s2
      FROM t WHERE a IS NOT NULL AND b IS NOT NULL AND score_a IS NOT NULL AND score_b IS NOT NULL AND a <> b)
SELECT season_code, team_1, team_2, count(*) AS games, count(*) FILTER (WHERE s1 > s2) AS wins_1,
       count(*) FILTER (WHERE s2 > s1) AS wins_2, CAST(sum(s1) AS BIGINT) AS points_1, CAST(sum(s2) AS BIGINT) AS points_2
FROM p GROUP BY ALL
