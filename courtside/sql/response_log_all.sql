-- Scope: every logged run.
WITH log_source AS (SELECT * FROM api_responses),
runs_source AS (SELECT * FROM ingest_runs),
