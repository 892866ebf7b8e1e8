-- Outcome of each valid-product line's customer ID.
WITH typed AS (<<clean_holding_values>>),
lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY src_file, src_line ORDER BY loaded_at) AS rn FROM typed
    ) WHERE rn = 1
),
valid AS (SELECT * FROM lines WHERE product_id IN ('P001', 'P002', 'P003', 'P004', 'P005')),
donors AS (
    SELECT upper(customer_name) AS n, date_of_birth AS b FROM valid
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND date_of_birth IS NOT NULL GROUP BY 1, 2
),
o AS (
    SELECT CASE WHEN v.customer_id IS NOT NULL THEN 'valid' WHEN d.n IS NOT NULL THEN 'recovered' ELSE 'lost' END AS outcome
    FROM valid v LEFT JOIN donors d ON v.customer_id IS NULL AND upper(v.customer_name) = d.n AND v.date_of_birth = d.b
)
SELECT k.outcome, count(o.outcome) AS rows
FROM (VALUES ('valid'), ('recovered'), ('lost')) k(outcome) LEFT JOIN o ON o.outcome = k.outcome
GROUP BY k.outcome
