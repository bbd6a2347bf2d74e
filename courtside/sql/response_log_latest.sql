-- Scope: the run with the greatest start time.
WITH runs_source AS (
    SELECT * FROM ingest_runs
    WHERE run_stamp = (SELECT max({'t': started_at, 'r': run_stamp}).r FROM ingest_runs)
), log_source AS (SELECT * FROM api_responses WHERE run_stamp IN (SELECT run_stamp FROM runs_source)),
