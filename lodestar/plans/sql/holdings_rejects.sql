-- Delivered holdings lines that do not reach silver, with the first reason.
WITH typed AS (<<clean_holding_values>>),
raw_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY src_file, src_line ORDER BY loaded_at) AS rn FROM holding_rows
    ) WHERE rn = 1
),
lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY src_file, src_line ORDER BY loaded_at) AS rn FROM typed
    ) WHERE rn = 1
),
valid AS (SELECT * FROM lines WHERE product_id IN ('P001', 'P002', 'P003', 'P004', 'P005')),
donors AS (
    SELECT upper(customer_name) AS n, date_of_birth AS b, min(customer_id) AS donor FROM valid
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND date_of_birth IS NOT NULL GROUP BY 1, 2
),
recovered AS (
    SELECT v.* REPLACE (coalesce(v.customer_id, d.donor) AS customer_id)
    FROM valid v LEFT JOIN donors d ON v.customer_id IS NULL AND upper(v.customer_name) = d.n AND v.date_of_birth = d.b
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, product_id
        ORDER BY acquisition_date DESC NULLS LAST, loaded_at DESC, src_file, src_line) AS rn
    FROM recovered WHERE customer_id IS NOT NULL
),
reasons AS (
    SELECT src_file, src_line, 'bad_product' AS reason FROM lines
    WHERE product_id IS NULL OR product_id NOT IN ('P001', 'P002', 'P003', 'P004', 'P005')
    UNION ALL SELECT src_file, src_line, 'no_customer' FROM recovered WHERE customer_id IS NULL
    UNION ALL SELECT src_file, src_line, 'superseded' FROM ranked WHERE rn > 1
    UNION ALL SELECT src_file, src_line, 'sentinel_amount' FROM ranked
    WHERE rn = 1 AND coalesce(total_account_balance = -9999 OR total_liabilities IN (-9999, 999999999), false)
)
SELECT r.src_file, r.src_line, r.reason, l.ProductID, l.CustomerID
FROM reasons r JOIN raw_lines l ON r.src_file = l.src_file AND r.src_line = l.src_line
