-- One row per holding customer with a flag per catalogue product.
WITH sh AS (<<silver_holdings>>)
SELECT customer_id,
       bool_or(product_id = 'P001') AS has_p001, bool_or(product_id = 'P002') AS has_p002,
       bool_or(product_id = 'P003') AS has_p003, bool_or(product_id = 'P004') AS has_p004,
       bool_or(product_id = 'P005') AS has_p005,
       CAST(count(DISTINCT product_id) AS INTEGER) AS n_products
FROM sh GROUP BY customer_id
