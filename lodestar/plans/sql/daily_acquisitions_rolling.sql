-- Daily acquisitions per product with trailing 7- and 30-day totals.
WITH sh AS (<<silver_holdings>>),
d AS (SELECT product_id, acquisition_date, count(*) AS n FROM sh WHERE acquisition_date IS NOT NULL GROUP BY 1, 2)
SELECT a.product_id, a.acquisition_date, a.n AS acquisitions,
       (SELECT sum(b.n) FROM d b WHERE b.product_id = a.product_id
            AND b.acquisition_date BETWEEN a.acquisition_date - 6 AND a.acquisition_date) AS last_7d,
       (SELECT sum(b.n) FROM d b WHERE b.product_id = a.product_id
            AND b.acquisition_date BETWEEN a.acquisition_date - 29 AND a.acquisition_date) AS last_30d
FROM d a
