-- Customers holding each pair of products.
WITH sh AS (<<silver_holdings>>),
p AS (SELECT DISTINCT customer_id, product_id FROM sh)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY 1, 2
