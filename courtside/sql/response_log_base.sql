-- Shared steps of the response-log statements: copies of a response count
-- once; an attempt with a 429 or null status is spoiled; the accepted attempt
-- is the smallest unspoiled one; bodies are decoded with DuckDB's JSON
-- functions; the cut-off is a running window over one row per game.
log AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY response_id) AS rn FROM log_source) WHERE rn = 1
), att AS (
    SELECT run_stamp, season_code, game_code, attempt,
           bool_or(status_code IS NULL OR status_code = 429) AS spoiled,
           count(*) AS requests,
           count(*) FILTER (WHERE status_code = 429) AS throttled,
           count(*) FILTER (WHERE status_code IS NULL) AS transport_errors,
           max(fetched_at) AS last_fetched_at
    FROM log GROUP BY ALL
), games AS (
    SELECT run_stamp, season_code, game_code, count(*) AS attempts,
           count(*) FILTER (WHERE spoiled) AS spoiled_attempts,
           min(attempt) FILTER (WHERE NOT spoiled) AS accepted_attempt,
           CAST(sum(throttled) AS BIGINT) AS throttled, CAST(sum(transport_errors) AS BIGINT) AS transport_errors,
           max(last_fetched_at) AS last_fetched_at
    FROM att GROUP BY ALL
), acc AS (
    SELECT l.*, coalesce(json_valid(l.body), false) AS is_json
    FROM log l JOIN games g
      ON l.run_stamp = g.run_stamp AND l.season_code = g.season_code
     AND l.game_code = g.game_code AND l.attempt = g.accepted_attempt
), parsed AS (
    SELECT *, CASE WHEN is_json THEN CAST(body AS JSON) END AS j FROM acc
), hdr AS (
    SELECT *,
      coalesce(api = 'Header' AND is_json AND json_type(j) = 'OBJECT'
        AND (json_type(j->'Round') IN ('UBIGINT', 'BIGINT')
             OR (json_type(j->'Round') = 'VARCHAR' AND regexp_full_match(j->>'Round', '[+-]?[0-9]+')))
        AND json_type(j->'Date') = 'VARCHAR' AND len(string_split(j->>'Date', '/')) >= 3
        AND json_type(j->'Phase') = 'VARCHAR', false) AS hv
    FROM parsed
), rows1 AS (
    SELECT *, CASE WHEN hv THEN coalesce(upper(left(string_split(lower(j->>'Phase'), ' ')[1], 1)) || substr(string_split(lower(j->>'Phase'), ' ')[1], 2), '') || coalesce(upper(left(string_split(lower(j->>'Phase'), ' ')[2], 1)) || substr(string_split(lower(j->>'Phase'), ' ')[2], 2), '') END AS label,
           CASE WHEN hv THEN CAST(j->>'Round' AS BIGINT) END AS hround
    FROM hdr
), box AS (
    SELECT run_stamp, season_code, game_code, j FROM rows1 WHERE api = 'Boxscore' AND is_json
), box_top AS (
    SELECT run_stamp, season_code, game_code, j,
      CASE WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
           WHEN coalesce(json_type(j->'ByQuarter') <> 'ARRAY' OR json_array_length(j->'ByQuarter') < 2
                OR (j->'ByQuarter'->0->'Team') IS NULL OR (j->'ByQuarter'->1->'Team') IS NULL, true) THEN 'few_quarters'
           WHEN coalesce(json_type(j->'Stats') <> 'ARRAY', true) THEN 'no_stats' END AS top_error,
      (j->'ByQuarter'->0->>'Team') || '-' || (j->'ByQuarter'->1->>'Team') AS game
    FROM box
), blocks AS (
    SELECT run_stamp, season_code, game_code,
           unnest(CAST(json_extract(j, '$.Stats[*]') AS JSON[])) AS blk,
           generate_subscripts(CAST(json_extract(j, '$.Stats[*]') AS JSON[]), 1) AS bi
    FROM box_top WHERE top_error IS NULL
), block_check AS (
    SELECT *, coalesce(json_type(blk) <> 'OBJECT' OR (blk->'Team') IS NULL
              OR json_type(blk->'PlayersStats') <> 'ARRAY' OR json_array_length(blk->'PlayersStats') = 0, true) AS bad
    FROM blocks
), players AS (
    SELECT run_stamp, season_code, game_code, bi,
           unnest(CAST(json_extract(blk, '$.PlayersStats[*]') AS JSON[])) AS p,
           generate_subscripts(CAST(json_extract(blk, '$.PlayersStats[*]') AS JSON[]), 1) AS pi
    FROM block_check WHERE NOT bad
), player_check AS (
    SELECT *,
      CASE WHEN (p->'Player_ID') IS NULL THEN 'missing_key'
           WHEN json_type(p->'Player_ID') = 'NULL' THEN 'null_required'
           WHEN (p->'Team') IS NULL THEN 'missing_key'
           WHEN (p->'IsStarter') IS NULL THEN 'missing_key'
           WHEN json_type(p->'IsStarter') = 'NULL' THEN 'null_required'
           WHEN (p->'IsPlaying') IS NULL THEN 'missing_key'
           WHEN json_type(p->'IsPlaying') = 'NULL' THEN 'null_required'
           WHEN (p->'Player_ID') IS NULL OR (p->'Team') IS NULL OR (p->'IsStarter') IS NULL OR (p->'IsPlaying') IS NULL OR (p->'Dorsal') IS NULL OR (p->'Player') IS NULL OR (p->'Minutes') IS NULL OR (p->'Points') IS NULL OR (p->'FieldGoalsMade2') IS NULL OR (p->'FieldGoalsAttempted2') IS NULL OR (p->'FieldGoalsMade3') IS NULL OR (p->'FieldGoalsAttempted3') IS NULL OR (p->'FreeThrowsMade') IS NULL OR (p->'FreeThrowsAttempted') IS NULL OR (p->'OffensiveRebounds') IS NULL OR (p->'DefensiveRebounds') IS NULL OR (p->'TotalRebounds') IS NULL OR (p->'Assistances') IS NULL OR (p->'Steals') IS NULL OR (p->'Turnovers') IS NULL OR (p->'BlocksFavour') IS NULL OR (p->'BlocksAgainst') IS NULL OR (p->'FoulsCommited') IS NULL OR (p->'FoulsReceived') IS NULL OR (p->'Valuation') IS NULL OR (p->'Plusminus') IS NULL THEN 'missing_key' END AS perr
    FROM players
), errs AS (
    SELECT run_stamp, season_code, game_code, bi, 0 AS pi, 'bad_block' AS err FROM block_check WHERE bad
    UNION ALL
    SELECT run_stamp, season_code, game_code, bi, pi, perr FROM player_check WHERE perr IS NOT NULL
), first_err AS (
    SELECT run_stamp, season_code, game_code, min({'b': bi, 'p': pi, 'e': err}) AS fe
    FROM errs GROUP BY ALL
), box_status AS (
    SELECT t.run_stamp, t.season_code, t.game_code, t.game,
           coalesce(t.top_error, f.fe.e) AS box_error, f.fe AS fe
    FROM box_top t LEFT JOIN first_err f USING (run_stamp, season_code, game_code)
), kept_players AS (
    SELECT pc.*, bs.game FROM player_check pc JOIN box_status bs USING (run_stamp, season_code, game_code)
    WHERE bs.fe IS NULL OR {'b': pc.bi, 'p': pc.pi} < {'b': bs.fe.b, 'p': bs.fe.p}
), rows2 AS (
    SELECT r.*, bs.box_error FROM rows1 r
    LEFT JOIN box_status bs ON r.api = 'Boxscore' AND bs.run_stamp = r.run_stamp
     AND bs.season_code = r.season_code AND bs.game_code = r.game_code
), gctx AS (
    SELECT run_stamp, season_code, game_code,
           bool_or(hv) AS header_ok,
           max(hround) FILTER (WHERE hv) AS ctx_round,
           max(label) FILTER (WHERE hv) AS ctx_label,
           bool_or(api = 'Header') AS has_header_row,
           max(status_code) FILTER (WHERE api = 'Header') AS header_status,
           bool_or(is_json) FILTER (WHERE api = 'Header') AS header_json,
           max(fetched_at) AS last_fetched
    FROM rows2 GROUP BY ALL
), rows3 AS (
    SELECT r.*, g.header_ok, g.ctx_round, g.ctx_label, upper(g.ctx_label) AS ctx_phase,
           g.has_header_row, g.header_status, g.header_json,
           CASE WHEN NOT r.is_json THEN 'not_json'
                WHEN r.api = 'Header' AND NOT r.hv THEN 'bad_header'
                WHEN r.api IN ('Boxscore', 'Comparison') AND NOT g.header_ok THEN 'no_context'
                WHEN r.api = 'Comparison' AND json_type(r.j) <> 'OBJECT' THEN 'bad_comparison'
                WHEN r.api = 'Boxscore' AND r.box_error IS NOT NULL THEN 'bad_boxscore' END AS reason
    FROM rows2 r JOIN gctx g USING (run_stamp, season_code, game_code)
), limits AS (
    SELECT run_stamp, season_code, any_value(failed_extractions_limit) AS lim FROM runs_source GROUP BY ALL
), per_game AS (
    SELECT run_stamp, season_code, game_code,
           CAST(count(*) FILTER (WHERE hv AND starts_with(label, 'FinalFour')) AS BIGINT) AS ff,
           CAST(count(reason) AS BIGINT) AS failures
    FROM rows3 GROUP BY ALL
), cut AS (
    SELECT p.*, coalesce(l.lim, 50) AS lim,
           coalesce(sum(ff) OVER w, 0) AS final_four_before,
           coalesce(sum(failures) OVER w, 0) AS failures_before
    FROM per_game p LEFT JOIN limits l USING (run_stamp, season_code)
    WINDOW w AS (PARTITION BY p.run_stamp, p.season_code ORDER BY p.game_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), cut2 AS (
    SELECT *, final_four_before < 4 AND failures_before <= lim AS kept FROM cut
), pend AS (
    SELECT run_stamp, season_code, min(game_code) AS first_pending_code FROM games
    WHERE accepted_attempt IS NULL GROUP BY ALL
), detail AS (
    SELECT r.*, c.kept, c.final_four_before, c.failures_before, c.ff AS final_four_game,
           c.failures AS failures_game, c.lim,
           c.kept AND (p.first_pending_code IS NULL OR r.game_code < p.first_pending_code) AS publishable
    FROM rows3 r JOIN cut2 c USING (run_stamp, season_code, game_code)
    LEFT JOIN pend p USING (run_stamp, season_code)
)
