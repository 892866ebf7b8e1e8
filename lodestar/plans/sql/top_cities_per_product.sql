-- The three cities with most distinct holders of each product type.
WITH sh AS (<<silver_holdings>>),
dc AS (<<dim_customer>>),
f AS (SELECT <<tc:product_type>> AS product_type, <<tc:customer_id>> AS customer_id FROM sh),
h AS (SELECT f.product_type, dc.city, count(DISTINCT f.customer_id) AS holders
      FROM f JOIN dc ON f.customer_id = dc.customer_id WHERE dc.city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_type ORDER BY holders DESC, city) AS rank FROM h)
SELECT product_type, CAST(rank AS INTEGER) AS rank, city, holders FROM r WHERE rank <= 3
