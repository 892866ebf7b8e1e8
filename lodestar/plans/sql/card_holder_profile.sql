-- Profile of card holders over <<silver_holdings>> and <<dim_customer>>, at the
-- run date 2025-09-30.  Facts carry title-cased IDs; every silver
-- acquisition of P003 is a card acquisition.
WITH sh AS (<<silver_holdings>>),
dc AS (<<dim_customer>>),
cohort AS (SELECT DISTINCT customer_id FROM sh WHERE product_id = 'P003'),
j AS (
    SELECT c.customer_id, d.gender, d.income, d.marital_status,
           make_date(d.date_of_birth_key // 10000, d.date_of_birth_key // 100 % 100, d.date_of_birth_key % 100) AS dob,
           make_date(d.join_date_key // 10000, d.join_date_key // 100 % 100, d.join_date_key % 100) AS jd
    FROM cohort c LEFT JOIN dc d ON c.customer_id = d.customer_id
)
SELECT customer_id,
       CAST(2025 - year(dob) - CASE WHEN 930 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END AS INTEGER) AS age,
       gender, income,
       CAST(2025 - year(jd) - CASE WHEN 930 < month(jd) * 100 + day(jd) THEN 1 ELSE 0 END AS INTEGER) AS customer_duration,
       marital_status
FROM j
