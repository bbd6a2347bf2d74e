-- Stored player lines without exact duplicates.
SELECT DISTINCT * FROM box_score_lines
