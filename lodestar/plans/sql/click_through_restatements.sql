-- Click-through by send month, computed anew from the rows known at each month end.
WITH ends AS (SELECT DISTINCT last_day(CAST(loaded_at AS DATE)) AS known_at FROM interaction_rows),
latest AS (
    SELECT * FROM (
        SELECT e.known_at, t.*, row_number() OVER (
            PARTITION BY known_at, customer_id, campaign_id
            ORDER BY sent_date DESC NULLS LAST, loaded_at DESC, src_file, src_line) AS rn
        FROM (<<typed_interactions>>) t JOIN ends e ON CAST(t.loaded_at AS DATE) <= e.known_at
        WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL
    ) WHERE rn = 1 AND sent_date IS NOT NULL
)
SELECT CAST(date_trunc('month', sent_date) AS DATE) AS month, known_at, count(*) AS contacts,
       count(*) FILTER (WHERE click_status = 'yes') AS clicks,
       CAST(((2000 * count(*) FILTER (WHERE click_status = 'yes') + count(*)) // (2 * count(*))) / 10.0 AS DECIMAL(4, 1)) AS click_through_ratio
FROM latest GROUP BY 1, 2
