-- Row counts of the three bronze tables.
SELECT 'holding_rows' AS table_name, count(*) AS row_count FROM holding_rows
UNION ALL SELECT 'campaign_rows', count(*) FROM campaign_rows
UNION ALL SELECT 'interaction_rows', count(*) FROM interaction_rows
