-- Display name per player and spelling counts, raw and folded.
WITH c AS (SELECT player_id, player, season_code,
                  CASE WHEN regexp_full_match(split_part(game_id, '_', 2), '[+-]?[0-9]+') THEN CAST(split_part(game_id, '_', 2) AS BIGINT) END AS code
           FROM box_score_lines)
SELECT player_id,
       (min({'s': season_code, 'c': coalesce(code, 4611686018427387904), 'p': player}) FILTER (WHERE player IS NOT NULL)).p AS player,
       count(DISTINCT player) AS spellings,
       count(DISTINCT upper(strip_accents(regexp_replace(player, '^\s+|\s+$', '', 'g')))) AS folded_spellings
FROM c GROUP BY player_id
