-- Customers by join year with products held and card uptake.
WITH sh AS (<<silver_holdings>>),
c AS (SELECT customer_id, year(min(join_date)) AS join_year, count(*) AS n, bool_or(product_id = 'P003') AS card
      FROM sh GROUP BY customer_id)
SELECT CAST(join_year AS INTEGER) AS join_year, count(*) AS customers, avg(n) AS mean_products,
       count(*) FILTER (WHERE card) / count(*) AS card_share
FROM c GROUP BY 1
