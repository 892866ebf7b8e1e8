-- Delivered files behind the bronze tables.
WITH t AS (
    SELECT 'holding_rows' AS table_name, src_file, src_line, loaded_at FROM holding_rows
    UNION ALL SELECT 'campaign_rows', src_file, src_line, loaded_at FROM campaign_rows
    UNION ALL SELECT 'interaction_rows', src_file, src_line, loaded_at FROM interaction_rows
),
per_line AS (SELECT table_name, src_file, src_line, count(DISTINCT loaded_at) AS loads FROM t GROUP BY 1, 2, 3)
SELECT t.table_name, t.src_file, count(*) AS rows, count(DISTINCT t.src_line) AS lines,
       min(t.loaded_at) AS first_loaded_at, max(t.loaded_at) AS last_loaded_at,
       (SELECT max(loads) > 1 FROM per_line p WHERE p.table_name = t.table_name AND p.src_file = t.src_file) AS redelivered
FROM t GROUP BY 1, 2
