-- Click-through by the sends a customer had received in the 30 days before.
WITH lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY src_file, src_line ORDER BY loaded_at) AS rn
        FROM interaction_rows
    ) WHERE rn = 1
),
typed AS (
    SELECT
        CASE WHEN lower(trim(Customer_ID)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other')
             THEN NULL ELSE upper(trim(Customer_ID)) END AS customer_id,
        CASE WHEN lower(trim(Campaign_ID)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other')
             THEN NULL ELSE upper(trim(Campaign_ID)) END AS campaign_id,
        CASE WHEN lower(trim(Promotion_Type)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other')
             THEN NULL ELSE lower(trim(Promotion_Type)) END AS promotion_type,
        CASE WHEN regexp_full_match(trim(Sent_Date), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2})?|\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}-\d{1,2}-\d{4}')
             THEN CAST(try_strptime(trim(Sent_Date), ['%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d', '%d-%m-%Y']) AS DATE) END AS sent_date,
        CASE WHEN lower(trim(Click_Status)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other')
             THEN NULL ELSE lower(trim(Click_Status)) END AS click_status,
        CASE WHEN regexp_full_match(trim(Click_Date), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2})?|\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}-\d{1,2}-\d{4}')
             THEN CAST(try_strptime(trim(Click_Date), ['%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d', '%d-%m-%Y']) AS DATE) END AS click_date,
        src_file, src_line, loaded_at
    FROM lines
),
sends AS (SELECT * FROM typed WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL AND sent_date IS NOT NULL),
prior AS (
    SELECT click_status, count(*) OVER (
        PARTITION BY customer_id ORDER BY sent_date
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_sends
    FROM sends
)
SELECT prior_sends, count(*) AS sends, count(*) FILTER (click_status = 'yes') AS clicks,
       CAST(((count(*) FILTER (click_status = 'yes') * 2000 + count(*)) // (2 * count(*))) / 10 AS DECIMAL(4, 1)) AS click_through_ratio
FROM prior GROUP BY prior_sends
