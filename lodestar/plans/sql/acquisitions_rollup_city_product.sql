-- Acquisitions by city and product type with subtotals and a grand total.
WITH sh AS (<<silver_holdings>>),
dc AS (<<dim_customer>>),
f AS (SELECT <<tc:product_type>> AS product_type, <<tc:customer_id>> AS customer_id FROM sh),
j AS (SELECT f.product_type, dc.city FROM f LEFT JOIN dc ON f.customer_id = dc.customer_id)
SELECT CASE grouping(city, product_type) WHEN 0 THEN 'city_type' WHEN 1 THEN 'city' WHEN 2 THEN 'type' ELSE 'all' END AS level,
       city, product_type, count(*) AS acquisitions
FROM j GROUP BY GROUPING SETS ((city, product_type), (city), (product_type), ())
