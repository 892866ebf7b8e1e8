-- Daily contacts per campaign, trailing seven-day contacts, running clicks.
WITH si AS (<<silver_interactions>>),
d AS (SELECT campaign_id, sent_date, count(*) AS n, count(*) FILTER (WHERE click_status = 'yes') AS c
      FROM si WHERE sent_date IS NOT NULL GROUP BY 1, 2)
SELECT a.campaign_id, a.sent_date, a.n AS contacts,
       (SELECT sum(b.n) FROM d b WHERE b.campaign_id = a.campaign_id AND b.sent_date BETWEEN a.sent_date - 6 AND a.sent_date) AS contacts_7d,
       (SELECT sum(b.c) FROM d b WHERE b.campaign_id = a.campaign_id AND b.sent_date <= a.sent_date) AS clicks_to_date
FROM d a
