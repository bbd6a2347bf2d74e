-- Stored player lines after ingesting the latest run only.
-- uses: response_log_latest
-- uses: response_log_base
, g AS (SELECT DISTINCT run_stamp, season_code, game_code, ctx_round, ctx_phase FROM detail
        WHERE api = 'Boxscore' AND header_ok AND publishable)
, flat AS (
SELECT DISTINCT
       printf('%s_%03d', k.season_code, k.game_code) || '_' || regexp_replace(p->>'Player_ID', '^\s+|\s+$', '', 'g') AS game_player_id,
       printf('%s_%03d', k.season_code, k.game_code) AS game_id, k.game, g.ctx_round AS round, g.ctx_phase AS phase, k.season_code,
       regexp_replace(p->>'Player_ID', '^\s+|\s+$', '', 'g') AS player_id,
       CASE WHEN json_type(p->'IsStarter') = 'BOOLEAN' THEN CASE WHEN CAST(p->>'IsStarter' AS BOOLEAN) THEN 1.0 ELSE 0.0 END ELSE TRY_CAST(p->>'IsStarter' AS DOUBLE) END AS is_starter,
       CASE WHEN json_type(p->'IsPlaying') = 'BOOLEAN' THEN CASE WHEN CAST(p->>'IsPlaying' AS BOOLEAN) THEN 1.0 ELSE 0.0 END ELSE TRY_CAST(p->>'IsPlaying' AS DOUBLE) END AS is_playing,
       p->>'Team' AS team_id, p->>'Dorsal' AS dorsal, p->>'Player' AS player,
       nullif(p->>'Minutes', 'DNP') AS minutes,
       CASE WHEN json_type(p->'Points') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'Points') = 'VARCHAR' AND regexp_full_match(p->>'Points', '[+-]?[0-9]+')) THEN CAST(p->>'Points' AS BIGINT) END AS points,
       CASE WHEN json_type(p->'FieldGoalsMade2') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'FieldGoalsMade2') = 'VARCHAR' AND regexp_full_match(p->>'FieldGoalsMade2', '[+-]?[0-9]+')) THEN CAST(p->>'FieldGoalsMade2' AS BIGINT) END AS two_points_made,
       CASE WHEN json_type(p->'FieldGoalsAttempted2') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'FieldGoalsAttempted2') = 'VARCHAR' AND regexp_full_match(p->>'FieldGoalsAttempted2', '[+-]?[0-9]+')) THEN CAST(p->>'FieldGoalsAttempted2' AS BIGINT) END AS two_points_attempted,
       CASE WHEN json_type(p->'FieldGoalsMade3') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'FieldGoalsMade3') = 'VARCHAR' AND regexp_full_match(p->>'FieldGoalsMade3', '[+-]?[0-9]+')) THEN CAST(p->>'FieldGoalsMade3' AS BIGINT) END AS three_points_made,
       CASE WHEN json_type(p->'FieldGoalsAttempted3') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'FieldGoalsAttempted3') = 'VARCHAR' AND regexp_full_match(p->>'FieldGoalsAttempted3', '[+-]?[0-9]+')) THEN CAST(p->>'FieldGoalsAttempted3' AS BIGINT) END AS three_points_attempted,
       CASE WHEN json_type(p->'FreeThrowsMade') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'FreeThrowsMade') = 'VARCHAR' AND regexp_full_match(p->>'FreeThrowsMade', '[+-]?[0-9]+')) THEN CAST(p->>'FreeThrowsMade' AS BIGINT) END AS free_throws_made,
       CASE WHEN json_type(p->'FreeThrowsAttempted') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'FreeThrowsAttempted') = 'VARCHAR' AND regexp_full_match(p->>'FreeThrowsAttempted', '[+-]?[0-9]+')) THEN CAST(p->>'FreeThrowsAttempted' AS BIGINT) END AS free_throws_attempted,
       CASE WHEN json_type(p->'OffensiveRebounds') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'OffensiveRebounds') = 'VARCHAR' AND regexp_full_match(p->>'OffensiveRebounds', '[+-]?[0-9]+')) THEN CAST(p->>'OffensiveRebounds' AS BIGINT) END AS offensive_rebounds,
       CASE WHEN json_type(p->'DefensiveRebounds') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'DefensiveRebounds') = 'VARCHAR' AND regexp_full_match(p->>'DefensiveRebounds', '[+-]?[0-9]+')) THEN CAST(p->>'DefensiveRebounds' AS BIGINT) END AS defensive_rebounds,
       CASE WHEN json_type(p->'TotalRebounds') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'TotalRebounds') = 'VARCHAR' AND regexp_full_match(p->>'TotalRebounds', '[+-]?[0-9]+')) THEN CAST(p->>'TotalRebounds' AS BIGINT) END AS total_rebounds,
       CASE WHEN json_type(p->'Assistances') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'Assistances') = 'VARCHAR' AND regexp_full_match(p->>'Assistances', '[+-]?[0-9]+')) THEN CAST(p->>'Assistances' AS BIGINT) END AS assists,
       CASE WHEN json_type(p->'Steals') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'Steals') = 'VARCHAR' AND regexp_full_match(p->>'Steals', '[+-]?[0-9]+')) THEN CAST(p->>'Steals' AS BIGINT) END AS steals,
       CASE WHEN json_type(p->'Turnovers') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'Turnovers') = 'VARCHAR' AND regexp_full_match(p->>'Turnovers', '[+-]?[0-9]+')) THEN CAST(p->>'Turnovers' AS BIGINT) END AS turnovers,
       CASE WHEN json_type(p->'BlocksFavour') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'BlocksFavour') = 'VARCHAR' AND regexp_full_match(p->>'BlocksFavour', '[+-]?[0-9]+')) THEN CAST(p->>'BlocksFavour' AS BIGINT) END AS blocks_favour,
       CASE WHEN json_type(p->'BlocksAgainst') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'BlocksAgainst') = 'VARCHAR' AND regexp_full_match(p->>'BlocksAgainst', '[+-]?[0-9]+')) THEN CAST(p->>'BlocksAgainst' AS BIGINT) END AS blocks_against,
       CASE WHEN json_type(p->'FoulsCommited') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'FoulsCommited') = 'VARCHAR' AND regexp_full_match(p->>'FoulsCommited', '[+-]?[0-9]+')) THEN CAST(p->>'FoulsCommited' AS BIGINT) END AS fouls_committed,
       CASE WHEN json_type(p->'FoulsReceived') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'FoulsReceived') = 'VARCHAR' AND regexp_full_match(p->>'FoulsReceived', '[+-]?[0-9]+')) THEN CAST(p->>'FoulsReceived' AS BIGINT) END AS fouls_received,
       CASE WHEN json_type(p->'Valuation') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'Valuation') = 'VARCHAR' AND regexp_full_match(p->>'Valuation', '[+-]?[0-9]+')) THEN CAST(p->>'Valuation' AS BIGINT) END AS valuation,
       CASE WHEN json_type(p->'Plusminus') IN ('UBIGINT', 'BIGINT') OR (json_type(p->'Plusminus') = 'VARCHAR' AND regexp_full_match(p->>'Plusminus', '[+-]?[0-9]+')) THEN CAST(p->>'Plusminus' AS BIGINT) END AS plus_minus
FROM kept_players k JOIN g USING (run_stamp, season_code, game_code))

SELECT DISTINCT * FROM (SELECT game_player_id, game_id, game, round, phase, season_code, player_id, is_starter, is_playing, team_id, dorsal, player, minutes, points, two_points_made, two_points_attempted, three_points_made, three_points_attempted, free_throws_made, free_throws_attempted, offensive_rebounds, defensive_rebounds, total_rebounds, assists, steals, turnovers, blocks_favour, blocks_against, fouls_committed, fouls_received, valuation, plus_minus FROM box_score_lines UNION ALL SELECT game_player_id, game_id, game, round, phase, season_code, player_id, is_starter, is_playing, team_id, dorsal, player, minutes, points, two_points_made, two_points_attempted, three_points_made, three_points_attempted, free_throws_made, free_throws_attempted, offensive_rebounds, defensive_rebounds, total_rebounds, assists, steals, turnovers, blocks_favour, blocks_against, fouls_committed, fouls_received, valuation, plus_minus FROM flat)
