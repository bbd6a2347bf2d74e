-- Latest stored game per season by numeric game code; smallest id on ties.
WITH c AS (
    SELECT DISTINCT season_code, game_id, CAST(split_part(game_id, '_', 2) AS BIGINT) AS game_code
    FROM game_headers
    WHERE regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+')
), m AS (SELECT season_code, max(game_code) AS game_code FROM c GROUP BY season_code)
SELECT m.season_code, min(c.game_id) AS game_id, m.game_code
FROM m JOIN c ON c.season_code = m.season_code AND c.game_code = m.game_code
GROUP BY m.season_code, m.game_code
