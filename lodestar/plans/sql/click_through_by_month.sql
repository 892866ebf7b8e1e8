-- Contacts, clicks and ratio per send month.
WITH si AS (<<silver_interactions>>)
SELECT CAST(date_trunc('month', sent_date) AS DATE) AS month, count(*) AS contacts,
       count(*) FILTER (WHERE click_status = 'yes') AS clicks,
       CAST(((2000 * count(*) FILTER (WHERE click_status = 'yes') + count(*)) // (2 * count(*))) / 10.0 AS DECIMAL(4, 1)) AS click_through_ratio
FROM si GROUP BY 1
