-- Contacts, acquisitions and holdings of each customer in every month of 2025 to September.
WITH sh AS (<<silver_holdings>>),
si AS (<<silver_interactions>>),
months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2025-10-01', INTERVAL 1 MONTH)),
held AS (
    SELECT c.customer_id, m.month,
           count(*) FILTER (date_trunc('month', h.acquisition_date) = m.month) AS products_acquired,
           count(*) FILTER (h.acquisition_date <= last_day(m.month)) AS products_held,
           sum(h.total_account_balance) FILTER (h.acquisition_date <= last_day(m.month)) AS balance_held
    FROM (SELECT DISTINCT customer_id FROM sh) c CROSS JOIN months m JOIN sh h ON h.customer_id = c.customer_id
    GROUP BY 1, 2
),
sent AS (
    SELECT customer_id, CAST(date_trunc('month', sent_date) AS DATE) AS month, count(*) AS contacts, count(*) FILTER (click_status = 'yes') AS clicks
    FROM si GROUP BY 1, 2
)
SELECT h.customer_id, h.month, coalesce(s.contacts, 0) AS contacts, coalesce(s.clicks, 0) AS clicks,
       h.products_acquired, h.products_held, h.balance_held
FROM held h LEFT JOIN sent s ON s.customer_id = h.customer_id AND s.month = h.month
