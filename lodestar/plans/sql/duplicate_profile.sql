-- Repetition in the raw tables.
WITH h AS (SELECT 'holding_rows' AS t, src_file, src_line, loaded_at, upper(trim(CustomerID)) AS k1, upper(trim(ProductID)) AS k2 FROM holding_rows),
c AS (SELECT 'campaign_rows' AS t, src_file, src_line, loaded_at, upper(trim(CampaignID)) AS k1, NULL AS k2 FROM campaign_rows),
i AS (SELECT 'interaction_rows' AS t, src_file, src_line, loaded_at, upper(trim(Customer_ID)) AS k1, upper(trim(Campaign_ID)) AS k2 FROM interaction_rows),
a AS (SELECT * FROM h UNION ALL SELECT * FROM c UNION ALL SELECT * FROM i),
lines AS (SELECT t, src_file, src_line, count(DISTINCT loaded_at) AS loads, min(k1) AS k1, min(k2) AS k2 FROM a GROUP BY 1, 2, 3),
keys AS (SELECT t, k1, k2, count(*) AS n FROM lines GROUP BY 1, 2, 3),
row_stats AS (SELECT t, count(*) AS rows, count(*) - count(DISTINCT (src_file, src_line, loaded_at)) AS exact_repeats FROM a GROUP BY 1),
line_stats AS (SELECT t, count(*) FILTER (WHERE loads > 1) AS redelivered, count(*) AS distinct_lines FROM lines GROUP BY 1),
key_stats AS (SELECT t, count(*) AS key_groups, count(*) FILTER (WHERE n >= 2) AS repeated_keys FROM keys GROUP BY 1)
SELECT r.t AS table_name, r.rows, r.exact_repeats, l.redelivered, l.distinct_lines, k.key_groups, k.repeated_keys
FROM row_stats r JOIN line_stats l USING (t) JOIN key_stats k USING (t)
