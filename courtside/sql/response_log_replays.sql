-- Scope: runs that named an explicit start code.
WITH runs_source AS (SELECT * FROM ingest_runs WHERE game_code_start IS NOT NULL),
log_source AS (SELECT a.* FROM api_responses a SEMI JOIN runs_source r
               ON a.run_stamp = r.run_stamp AND a.season_code = r.season_code),
