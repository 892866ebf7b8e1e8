-- One row per holding customer with products, balance and engagement.
WITH sh AS (<<silver_holdings>>),
si AS (<<silver_interactions>>),
h AS (SELECT customer_id, list_sort(list_distinct(list(product_id))) AS products, sum(total_account_balance) AS total_balance
      FROM sh GROUP BY customer_id),
i AS (SELECT customer_id, count(*) AS contacts, count(*) FILTER (WHERE click_status = 'yes') AS clicks, max(sent_date) AS last_sent_date
      FROM si GROUP BY customer_id)
SELECT h.customer_id, h.products, CAST(h.total_balance AS DECIMAL(22, 2)) AS total_balance,
       coalesce(i.contacts, 0) AS contacts, coalesce(i.clicks, 0) AS clicks, i.last_sent_date
FROM h LEFT JOIN i ON h.customer_id = i.customer_id
