-- One row per campaign in <<silver_campaigns>> or <<silver_interactions>>.
WITH si AS (<<silver_interactions>>),
sc AS (<<silver_campaigns>>),
agg AS (
    SELECT campaign_id, count(*) AS contacts, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (WHERE click_status = 'yes') AS clicks
    FROM si GROUP BY campaign_id
),
j AS (
    SELECT coalesce(a.campaign_id, c.campaign_id) AS campaign_id, c.name AS campaign_name,
           coalesce(a.contacts, 0) AS contacts, coalesce(a.customers, 0) AS customers, coalesce(a.clicks, 0) AS clicks,
           c.budget, CAST(c.budget * 100 AS HUGEINT) AS cents
    FROM agg a FULL OUTER JOIN sc c ON a.campaign_id = c.campaign_id
)
SELECT campaign_id, campaign_name, contacts, customers, clicks,
       CASE WHEN contacts > 0 THEN CAST(((2000 * clicks + contacts) // (2 * contacts)) / 10.0 AS DECIMAL(4, 1)) END AS click_through_ratio,
       budget,
       CASE WHEN clicks > 0 AND cents IS NOT NULL
            THEN CAST(sign(cents) * ((2 * abs(cents) + clicks) // (2 * clicks)) / 100.0 AS DECIMAL(14, 2)) END AS cost_per_click
FROM j
