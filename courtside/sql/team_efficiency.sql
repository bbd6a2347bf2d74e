-- Ratings and rates per team and season over games of exactly two teams.
WITH l AS (
    SELECT season_code, game_id, regexp_replace(team_id, '^\s+|\s+$', '', 'g') AS team_id,
           coalesce(points, 0) AS pts, coalesce(two_points_made, 0) AS m2, coalesce(two_points_attempted, 0) AS a2,
           coalesce(three_points_made, 0) AS m3, coalesce(three_points_attempted, 0) AS a3,
           coalesce(free_throws_made, 0) AS fm, coalesce(free_throws_attempted, 0) AS fa,
           coalesce(offensive_rebounds, 0) AS orb, coalesce(defensive_rebounds, 0) AS drb, coalesce(turnovers, 0) AS tov
    FROM (SELECT DISTINCT * FROM box_score_lines) WHERE team_id IS NOT NULL
), g AS (
    SELECT season_code, game_id, min(team_id) AS t1, max(team_id) AS t2 FROM l
    GROUP BY ALL HAVING count(DISTINCT team_id) = 2
), both_sides AS (
    SELECT l.*, g.t1 AS team, l.team_id = g.t1 AS own FROM l JOIN g USING (season_code, game_id)
    UNION ALL
    SELECT l.*, g.t2 AS team, l.team_id = g.t2 AS own FROM l JOIN g USING (season_code, game_id)
), s AS (
    SELECT season_code, team, count(DISTINCT game_id) AS games,
           sum(a2 + a3) FILTER (WHERE own) AS shots, sum(a2 + a3 - orb + tov + 0.44::DOUBLE * fa) FILTER (WHERE own) AS poss,
           sum(a2 + a3 - orb + tov + 0.44::DOUBLE * fa) FILTER (WHERE NOT own) AS other_poss,
           sum(pts) FILTER (WHERE own) AS pts, sum(pts) FILTER (WHERE NOT own) AS other_pts,
           sum(m2 + 1.5 * m3) FILTER (WHERE own) AS made, sum(tov) FILTER (WHERE own) AS tov,
           sum(orb) FILTER (WHERE own) AS orb, sum(drb) FILTER (WHERE NOT own) AS other_drb, sum(fm) FILTER (WHERE own) AS fm
    FROM both_sides GROUP BY ALL
)
SELECT season_code, team AS team_id, games, poss AS possessions,
       CASE WHEN poss > 0 THEN 100 * pts / poss END AS offensive_rating,
       CASE WHEN other_poss > 0 THEN 100 * other_pts / other_poss END AS defensive_rating,
       CASE WHEN shots > 0 THEN made / shots END AS effective_shooting,
       CASE WHEN poss > 0 THEN tov / poss END AS turnover_rate,
       CASE WHEN orb + other_drb > 0 THEN orb / (orb + other_drb) END AS offensive_rebound_rate,
       CASE WHEN shots > 0 THEN fm / shots END AS free_throw_rate
FROM s
