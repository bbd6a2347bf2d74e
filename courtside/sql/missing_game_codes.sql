-- Gaps in 1..greatest stored code per season, found by walking every code.
WITH c AS (
    SELECT DISTINCT season_code, CAST(split_part(game_id, '_', 2) AS BIGINT) AS code
    FROM game_headers
    WHERE regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+')
), r AS (SELECT season_code, max(code) AS m FROM c GROUP BY season_code),
allc AS (SELECT season_code, unnest(range(1, m + 1)) AS code FROM r),
miss AS (SELECT a.season_code, a.code FROM allc a ANTI JOIN c USING (season_code, code)),
grp AS (SELECT season_code, code, code - row_number() OVER (PARTITION BY season_code ORDER BY code) AS g FROM miss)
SELECT season_code, min(code) AS gap_start, max(code) AS gap_end, max(code) - min(code) + 1 AS missing
FROM grp GROUP BY season_code, g
