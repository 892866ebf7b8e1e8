-- Contacts naming campaigns or customers the other clean tables lack.
WITH si AS (<<silver_interactions>>),
sc AS (<<silver_campaigns>>),
sh AS (<<silver_holdings>>)
SELECT customer_id, campaign_id,
       campaign_id NOT IN (SELECT campaign_id FROM sc) AS unknown_campaign,
       customer_id NOT IN (SELECT customer_id FROM sh) AS unknown_customer
FROM si
WHERE campaign_id NOT IN (SELECT campaign_id FROM sc) OR customer_id NOT IN (SELECT customer_id FROM sh)
