-- Scope: every stored player line.
WITH source_lines AS (SELECT * FROM box_score_lines),
