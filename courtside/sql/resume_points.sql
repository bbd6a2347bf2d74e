-- Start code per stored season without an explicit start: latest code + 1.
WITH c AS (
    SELECT season_code,
           CASE WHEN regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+')
                THEN CAST(split_part(game_id, '_', 2) AS BIGINT) END AS game_code
    FROM game_headers
)
SELECT season_code, max(game_code) AS last_game_code, coalesce(max(game_code) + 1, 1) AS start_code
FROM c GROUP BY season_code
