-- Responses and distinct games per ten-minute arrival window and status class.
WITH log AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY response_id) AS rn FROM api_responses) WHERE rn = 1
), c AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start,
           CASE WHEN status_code IS NULL THEN 'transport' WHEN status_code = 429 THEN 'throttled'
                WHEN status_code BETWEEN 200 AND 299 THEN 'ok' ELSE 'error' END AS status_class,
           season_code, game_code
    FROM log
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, status_class,
       count(*) AS responses, count(DISTINCT (season_code, game_code)) AS games
FROM c GROUP BY ALL
