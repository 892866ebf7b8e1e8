-- Days from send to click for timed clicks, per campaign.
WITH si AS (<<silver_interactions>>),
t AS (SELECT campaign_id, click_date - sent_date AS days FROM si
      WHERE click_status = 'yes' AND sent_date IS NOT NULL AND click_date IS NOT NULL)
SELECT campaign_id, count(*) AS timed_clicks, avg(days) AS mean_days, CAST(max(days) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE days < 0) AS before_send
FROM t GROUP BY campaign_id
