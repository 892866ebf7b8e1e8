-- Rows by lateness of their load against the business date they carry.
WITH d AS (
    SELECT 'holding_rows' AS table_name, loaded_at,
        CASE WHEN regexp_full_match(trim(AcquisitionDate), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2})?|\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}-\d{1,2}-\d{4}')
             THEN CAST(try_strptime(trim(AcquisitionDate), ['%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d', '%d-%m-%Y']) AS DATE) END AS b
    FROM holding_rows
    UNION ALL
    SELECT 'interaction_rows', loaded_at, greatest(
        CASE WHEN regexp_full_match(trim(Sent_Date), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2})?|\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}-\d{1,2}-\d{4}')
             THEN CAST(try_strptime(trim(Sent_Date), ['%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d', '%d-%m-%Y']) AS DATE) END,
        CASE WHEN regexp_full_match(trim(Click_Date), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2})?|\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}-\d{1,2}-\d{4}')
             THEN CAST(try_strptime(trim(Click_Date), ['%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d', '%d-%m-%Y']) AS DATE) END)
    FROM interaction_rows
)
SELECT table_name,
       CASE WHEN b IS NULL THEN 'no_date'
            WHEN CAST(loaded_at AS DATE) - b <= 0 THEN 'same_day'
            WHEN CAST(loaded_at AS DATE) - b <= 6 THEN '1-6'
            WHEN CAST(loaded_at AS DATE) - b <= 29 THEN '7-29'
            ELSE '30+' END AS bucket,
       count(*) AS rows
FROM d GROUP BY 1, 2
