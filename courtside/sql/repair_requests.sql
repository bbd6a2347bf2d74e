-- Requests for games below the resume point that some stored table lacks.
WITH stored AS (
    SELECT season_code, game_id, 'game_headers' AS t FROM game_headers
    UNION SELECT season_code, game_id, 'team_comparisons' FROM team_comparisons
    UNION SELECT season_code, game_id, 'box_score_lines' FROM box_score_lines
), coded AS (
    SELECT season_code, CAST(split_part(game_id, '_', 2) AS BIGINT) AS game_code, t FROM stored
    WHERE regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+')
), starts AS (
    SELECT h.season_code, coalesce(max(c.game_code) + 1, 1) AS start_code
    FROM game_headers h LEFT JOIN coded c ON c.season_code = h.season_code AND c.t = 'game_headers' GROUP BY ALL
), known AS (SELECT season_code, game_code FROM coded UNION SELECT season_code, game_code FROM api_responses),
lacking AS (
    SELECT k.season_code, k.game_code, list(w.t ORDER BY w.n) AS missing_tables
    FROM known k JOIN starts s ON s.season_code = k.season_code AND k.game_code < s.start_code
    CROSS JOIN (VALUES (1, 'game_headers'), (2, 'team_comparisons'), (3, 'box_score_lines')) w(n, t)
    WHERE NOT EXISTS (SELECT 1 FROM coded c WHERE c.season_code = k.season_code AND c.game_code = k.game_code AND c.t = w.t)
    GROUP BY ALL
)
SELECT season_code, game_code, api, n AS request_order,
       'https://stats.example.invalid/api/' || api || '?gamecode=' || game_code || '&seasoncode=' || season_code AS url, missing_tables
FROM lacking CROSS JOIN (VALUES (1, 'Header'), (2, 'Boxscore'), (3, 'Comparison')) a(n, api)
