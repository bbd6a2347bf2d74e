-- Bronze envelope of every kept accepted JSON response.
-- uses: response_log_all
-- uses: response_log_base
SELECT season_code, game_code, api, run_stamp AS ingestion_time, body AS raw_json
FROM detail WHERE kept AND is_json
