-- Team comparison rows of object payloads whose game has a valid header.
-- uses: response_log_all
-- uses: response_log_base
SELECT DISTINCT printf('%s_%03d', season_code, game_code) AS game_id, ctx_round AS round, ctx_phase AS phase, season_code,
       CASE WHEN json_type(j->'DefensiveReboundsA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'DefensiveReboundsA') = 'VARCHAR' AND regexp_full_match(j->>'DefensiveReboundsA', '[+-]?[0-9]+')) THEN CAST(j->>'DefensiveReboundsA' AS BIGINT) END AS defensive_rebounds_a,
       CASE WHEN json_type(j->'DefensiveReboundsB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'DefensiveReboundsB') = 'VARCHAR' AND regexp_full_match(j->>'DefensiveReboundsB', '[+-]?[0-9]+')) THEN CAST(j->>'DefensiveReboundsB' AS BIGINT) END AS defensive_rebounds_b,
       CASE WHEN json_type(j->'OffensiveReboundsA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'OffensiveReboundsA') = 'VARCHAR' AND regexp_full_match(j->>'OffensiveReboundsA', '[+-]?[0-9]+')) THEN CAST(j->>'OffensiveReboundsA' AS BIGINT) END AS offensive_rebounds_a,
       CASE WHEN json_type(j->'OffensiveReboundsB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'OffensiveReboundsB') = 'VARCHAR' AND regexp_full_match(j->>'OffensiveReboundsB', '[+-]?[0-9]+')) THEN CAST(j->>'OffensiveReboundsB' AS BIGINT) END AS offensive_rebounds_b,
       CASE WHEN json_type(j->'TurnoversStartersA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'TurnoversStartersA') = 'VARCHAR' AND regexp_full_match(j->>'TurnoversStartersA', '[+-]?[0-9]+')) THEN CAST(j->>'TurnoversStartersA' AS BIGINT) END AS turnovers_starters_a,
       CASE WHEN json_type(j->'TurnoversStartersB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'TurnoversStartersB') = 'VARCHAR' AND regexp_full_match(j->>'TurnoversStartersB', '[+-]?[0-9]+')) THEN CAST(j->>'TurnoversStartersB' AS BIGINT) END AS turnovers_starters_b,
       CASE WHEN json_type(j->'TurnoversBenchA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'TurnoversBenchA') = 'VARCHAR' AND regexp_full_match(j->>'TurnoversBenchA', '[+-]?[0-9]+')) THEN CAST(j->>'TurnoversBenchA' AS BIGINT) END AS turnovers_bench_a,
       CASE WHEN json_type(j->'TurnoversBenchB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'TurnoversBenchB') = 'VARCHAR' AND regexp_full_match(j->>'TurnoversBenchB', '[+-]?[0-9]+')) THEN CAST(j->>'TurnoversBenchB' AS BIGINT) END AS turnovers_bench_b,
       CASE WHEN json_type(j->'StealsStartersA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'StealsStartersA') = 'VARCHAR' AND regexp_full_match(j->>'StealsStartersA', '[+-]?[0-9]+')) THEN CAST(j->>'StealsStartersA' AS BIGINT) END AS steals_starters_a,
       CASE WHEN json_type(j->'StealsStartersB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'StealsStartersB') = 'VARCHAR' AND regexp_full_match(j->>'StealsStartersB', '[+-]?[0-9]+')) THEN CAST(j->>'StealsStartersB' AS BIGINT) END AS steals_starters_b,
       CASE WHEN json_type(j->'StealsBenchA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'StealsBenchA') = 'VARCHAR' AND regexp_full_match(j->>'StealsBenchA', '[+-]?[0-9]+')) THEN CAST(j->>'StealsBenchA' AS BIGINT) END AS steals_bench_a,
       CASE WHEN json_type(j->'StealsBenchB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'StealsBenchB') = 'VARCHAR' AND regexp_full_match(j->>'StealsBenchB', '[+-]?[0-9]+')) THEN CAST(j->>'StealsBenchB' AS BIGINT) END AS steals_bench_b,
       CASE WHEN json_type(j->'AssistsStartersA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'AssistsStartersA') = 'VARCHAR' AND regexp_full_match(j->>'AssistsStartersA', '[+-]?[0-9]+')) THEN CAST(j->>'AssistsStartersA' AS BIGINT) END AS assists_starters_a,
       CASE WHEN json_type(j->'AssistsStartersB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'AssistsStartersB') = 'VARCHAR' AND regexp_full_match(j->>'AssistsStartersB', '[+-]?[0-9]+')) THEN CAST(j->>'AssistsStartersB' AS BIGINT) END AS assists_starters_b,
       CASE WHEN json_type(j->'AssistsBenchA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'AssistsBenchA') = 'VARCHAR' AND regexp_full_match(j->>'AssistsBenchA', '[+-]?[0-9]+')) THEN CAST(j->>'AssistsBenchA' AS BIGINT) END AS assists_bench_a,
       CASE WHEN json_type(j->'AssistsBenchB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'AssistsBenchB') = 'VARCHAR' AND regexp_full_match(j->>'AssistsBenchB', '[+-]?[0-9]+')) THEN CAST(j->>'AssistsBenchB' AS BIGINT) END AS assists_bench_b,
       CASE WHEN json_type(j->'PointsStartersA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'PointsStartersA') = 'VARCHAR' AND regexp_full_match(j->>'PointsStartersA', '[+-]?[0-9]+')) THEN CAST(j->>'PointsStartersA' AS BIGINT) END AS points_starters_a,
       CASE WHEN json_type(j->'PointsStartersB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'PointsStartersB') = 'VARCHAR' AND regexp_full_match(j->>'PointsStartersB', '[+-]?[0-9]+')) THEN CAST(j->>'PointsStartersB' AS BIGINT) END AS points_starters_b,
       CASE WHEN json_type(j->'PointsBenchA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'PointsBenchA') = 'VARCHAR' AND regexp_full_match(j->>'PointsBenchA', '[+-]?[0-9]+')) THEN CAST(j->>'PointsBenchA' AS BIGINT) END AS points_bench_a,
       CASE WHEN json_type(j->'PointsBenchB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'PointsBenchB') = 'VARCHAR' AND regexp_full_match(j->>'PointsBenchB', '[+-]?[0-9]+')) THEN CAST(j->>'PointsBenchB' AS BIGINT) END AS points_bench_b,
       CASE WHEN json_type(j->'maxA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'maxA') = 'VARCHAR' AND regexp_full_match(j->>'maxA', '[+-]?[0-9]+')) THEN CAST(j->>'maxA' AS BIGINT) END AS max_a,
       CASE WHEN json_type(j->'maxB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'maxB') = 'VARCHAR' AND regexp_full_match(j->>'maxB', '[+-]?[0-9]+')) THEN CAST(j->>'maxB' AS BIGINT) END AS max_b,
       CASE WHEN json_type(j->'maxLeadA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'maxLeadA') = 'VARCHAR' AND regexp_full_match(j->>'maxLeadA', '[+-]?[0-9]+')) THEN CAST(j->>'maxLeadA' AS BIGINT) END AS max_lead_a,
       CASE WHEN json_type(j->'maxLeadB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'maxLeadB') = 'VARCHAR' AND regexp_full_match(j->>'maxLeadB', '[+-]?[0-9]+')) THEN CAST(j->>'maxLeadB' AS BIGINT) END AS max_lead_b
FROM detail WHERE api = 'Comparison' AND is_json AND json_type(j) = 'OBJECT' AND header_ok AND kept
