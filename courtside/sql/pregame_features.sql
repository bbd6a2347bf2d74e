-- Each side's record before a game, joined from all its games of earlier days.
WITH h AS (
    SELECT season_code, game_id, date, regexp_replace(team_id_a, '^\s+|\s+$', '', 'g') AS a,
           regexp_replace(team_id_b, '^\s+|\s+$', '', 'g') AS b, score_a - score_b AS m
    FROM (SELECT DISTINCT * FROM game_headers) WHERE date IS NOT NULL
), s AS (
    SELECT season_code, game_id, date, a AS team_id, b AS opponent_id, m FROM h WHERE a <> b
    UNION ALL SELECT season_code, game_id, date, b, a, -m FROM h WHERE a <> b
), k AS (SELECT DISTINCT season_code, game_id, date, team_id, opponent_id FROM s)
SELECT k.season_code, k.game_id, k.date, k.team_id, k.opponent_id, count(s.m) AS games_before, count(*) FILTER (WHERE s.m > 0) AS wins_before, avg(s.m) AS margin_before,
       avg(s.m) FILTER (WHERE k.date - s.date <= 30) AS margin_30_days,
       CAST(min(k.date - s.date) AS INTEGER) AS rest_days,
       count(s.m) FILTER (WHERE s.opponent_id = k.opponent_id) AS meetings_before,
       count(*) FILTER (WHERE s.m > 0 AND s.opponent_id = k.opponent_id) AS meeting_wins_before
FROM k LEFT JOIN s ON s.season_code = k.season_code AND s.team_id = k.team_id AND s.date < k.date AND s.m IS NOT NULL
GROUP BY ALL
