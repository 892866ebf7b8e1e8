-- Delivered contact lines that do not become clean contacts.
WITH raw_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY src_file, src_line ORDER BY loaded_at) AS rn FROM interaction_rows
    ) WHERE rn = 1
),
t AS (
    SELECT src_file, src_line, loaded_at, Customer_ID AS raw_customer, Campaign_ID AS raw_campaign,
        CASE WHEN lower(trim(Customer_ID)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other')
             THEN NULL ELSE upper(trim(Customer_ID)) END AS customer_id,
        CASE WHEN lower(trim(Campaign_ID)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other')
             THEN NULL ELSE upper(trim(Campaign_ID)) END AS campaign_id,
        CASE WHEN regexp_full_match(trim(Sent_Date), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2})?|\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}-\d{1,2}-\d{4}')
             THEN CAST(try_strptime(trim(Sent_Date), ['%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d', '%d-%m-%Y']) AS DATE) END AS sent_date
    FROM raw_lines
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, campaign_id
        ORDER BY sent_date DESC NULLS LAST, loaded_at DESC, src_file, src_line) AS rn
    FROM t WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL
)
SELECT src_file, src_line, 'missing_key' AS reason, raw_customer AS Customer_ID, raw_campaign AS Campaign_ID FROM t WHERE customer_id IS NULL OR campaign_id IS NULL
UNION ALL
SELECT src_file, src_line, 'superseded', raw_customer, raw_campaign FROM ranked WHERE rn > 1
