-- Typed game rows of valid accepted headers within the cut-off.
-- uses: response_log_all
-- uses: response_log_base
SELECT DISTINCT printf('%s_%03d', season_code, game_code) AS game_id,
       (j->>'CodeTeamA') || '-' || (j->>'CodeTeamB') AS game,
       CASE WHEN len(string_split(j->>'Date', '/')) = 3 THEN TRY_CAST(
            string_split(j->>'Date', '/')[3] || '-' || string_split(j->>'Date', '/')[2] || '-' || string_split(j->>'Date', '/')[1] AS DATE) END AS date,
       hround AS round, upper(label) AS phase, season_code,
       CASE WHEN json_type(j->'ScoreA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreA') = 'VARCHAR' AND regexp_full_match(j->>'ScoreA', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreA' AS BIGINT) END AS score_a,
       CASE WHEN json_type(j->'ScoreB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreB') = 'VARCHAR' AND regexp_full_match(j->>'ScoreB', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreB' AS BIGINT) END AS score_b,
       j->>'TeamA' AS team_a,
       j->>'TeamB' AS team_b,
       j->>'CodeTeamA' AS team_id_a,
       j->>'CodeTeamB' AS team_id_b,
       j->>'CoachA' AS coach_a,
       j->>'CoachB' AS coach_b,
       j->>'GameTime' AS game_time,
       j->>'RemainingPartialTime' AS remaining_partial_time,
       j->>'Referee1' AS referee_1,
       j->>'Referee2' AS referee_2,
       j->>'Referee3' AS referee_3,
       j->>'Stadium' AS stadium,
       CASE WHEN json_type(j->'Capacity') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'Capacity') = 'VARCHAR' AND regexp_full_match(j->>'Capacity', '[+-]?[0-9]+')) THEN CAST(j->>'Capacity' AS BIGINT) END AS capacity,
       j->>'wid' AS w_id,
       CASE WHEN json_type(j->'FoultsA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'FoultsA') = 'VARCHAR' AND regexp_full_match(j->>'FoultsA', '[+-]?[0-9]+')) THEN CAST(j->>'FoultsA' AS BIGINT) END AS fouls_a,
       CASE WHEN json_type(j->'FoultsB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'FoultsB') = 'VARCHAR' AND regexp_full_match(j->>'FoultsB', '[+-]?[0-9]+')) THEN CAST(j->>'FoultsB' AS BIGINT) END AS fouls_b,
       CASE WHEN json_type(j->'TimeoutsA') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'TimeoutsA') = 'VARCHAR' AND regexp_full_match(j->>'TimeoutsA', '[+-]?[0-9]+')) THEN CAST(j->>'TimeoutsA' AS BIGINT) END AS timeouts_a,
       CASE WHEN json_type(j->'TimeoutsB') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'TimeoutsB') = 'VARCHAR' AND regexp_full_match(j->>'TimeoutsB', '[+-]?[0-9]+')) THEN CAST(j->>'TimeoutsB' AS BIGINT) END AS timeouts_b,
       CASE WHEN json_type(j->'ScoreQuarter1A') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreQuarter1A') = 'VARCHAR' AND regexp_full_match(j->>'ScoreQuarter1A', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreQuarter1A' AS BIGINT) END AS score_quarter_1_a,
       CASE WHEN json_type(j->'ScoreQuarter1B') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreQuarter1B') = 'VARCHAR' AND regexp_full_match(j->>'ScoreQuarter1B', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreQuarter1B' AS BIGINT) END AS score_quarter_1_b,
       CASE WHEN json_type(j->'ScoreQuarter2A') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreQuarter2A') = 'VARCHAR' AND regexp_full_match(j->>'ScoreQuarter2A', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreQuarter2A' AS BIGINT) END AS score_quarter_2_a,
       CASE WHEN json_type(j->'ScoreQuarter2B') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreQuarter2B') = 'VARCHAR' AND regexp_full_match(j->>'ScoreQuarter2B', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreQuarter2B' AS BIGINT) END AS score_quarter_2_b,
       CASE WHEN json_type(j->'ScoreQuarter3A') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreQuarter3A') = 'VARCHAR' AND regexp_full_match(j->>'ScoreQuarter3A', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreQuarter3A' AS BIGINT) END AS score_quarter_3_a,
       CASE WHEN json_type(j->'ScoreQuarter3B') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreQuarter3B') = 'VARCHAR' AND regexp_full_match(j->>'ScoreQuarter3B', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreQuarter3B' AS BIGINT) END AS score_quarter_3_b,
       CASE WHEN json_type(j->'ScoreQuarter4A') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreQuarter4A') = 'VARCHAR' AND regexp_full_match(j->>'ScoreQuarter4A', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreQuarter4A' AS BIGINT) END AS score_quarter_4_a,
       CASE WHEN json_type(j->'ScoreQuarter4B') IN ('UBIGINT', 'BIGINT') OR (json_type(j->'ScoreQuarter4B') = 'VARCHAR' AND regexp_full_match(j->>'ScoreQuarter4B', '[+-]?[0-9]+')) THEN CAST(j->>'ScoreQuarter4B' AS BIGINT) END AS score_quarter_4_b,
       CAST(NULL AS BIGINT) AS score_extra_time_1_a,
       CAST(NULL AS BIGINT) AS score_extra_time_1_b,
       CAST(NULL AS BIGINT) AS score_extra_time_2_a,
       CAST(NULL AS BIGINT) AS score_extra_time_2_b,
       CAST(NULL AS BIGINT) AS score_extra_time_3_a,
       CAST(NULL AS BIGINT) AS score_extra_time_3_b,
       CAST(NULL AS BIGINT) AS score_extra_time_4_a,
       CAST(NULL AS BIGINT) AS score_extra_time_4_b
FROM detail WHERE api = 'Header' AND hv AND kept
