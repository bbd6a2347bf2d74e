-- Scope: stored player lines of season E2025.
WITH source_lines AS (SELECT * FROM box_score_lines WHERE season_code IN ('E2025')),
