-- Contacts per campaign by promotion type.
WITH si AS (<<silver_interactions>>)
SELECT campaign_id,
       count(*) FILTER (WHERE promotion_type = 'app') AS app,
       count(*) FILTER (WHERE promotion_type = 'sms') AS sms,
       count(*) FILTER (WHERE promotion_type = 'social') AS social,
       count(*) FILTER (WHERE promotion_type = 'email') AS email,
       count(*) FILTER (WHERE promotion_type = 'push') AS push,
       count(*) FILTER (WHERE promotion_type NOT IN ('app', 'sms', 'social', 'email', 'push')) AS other_type,
       count(*) FILTER (WHERE promotion_type IS NULL) AS no_type
FROM si GROUP BY campaign_id
