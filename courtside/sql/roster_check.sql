-- Listed and kept players of each accepted box score and the first error.
-- uses: response_log_all
-- uses: response_log_base
, all_blocks AS (SELECT run_stamp, season_code, game_code,
                        unnest(CAST(json_extract(j, '$.Stats[*]') AS JSON[])) AS blk
                 FROM box_top WHERE json_type(j) = 'OBJECT' AND json_type(j->'Stats') = 'ARRAY'),
listed AS (SELECT run_stamp, season_code, game_code,
                  sum(CASE WHEN json_type(blk->'PlayersStats') = 'ARRAY' THEN json_array_length(blk->'PlayersStats') ELSE 0 END) AS n
           FROM all_blocks GROUP BY ALL),
kept AS (SELECT run_stamp, season_code, game_code, count(*) AS n FROM kept_players GROUP BY ALL)
SELECT b.run_stamp, b.season_code, b.game_code, CAST(coalesce(l.n, 0) AS BIGINT) AS listed,
       coalesce(k.n, 0) AS kept, b.box_error AS error
FROM box_status b LEFT JOIN listed l USING (run_stamp, season_code, game_code)
LEFT JOIN kept k USING (run_stamp, season_code, game_code)
