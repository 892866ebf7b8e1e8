-- The product a customer lacks that holders of one of theirs most often hold too.
WITH sh AS (<<silver_holdings>>),
p AS (SELECT DISTINCT customer_id, product_id FROM sh),
n AS (SELECT product_id, count(*) AS holders FROM p GROUP BY 1),
pair AS (
    SELECT a.product_id AS x, b.product_id AS y, count(*) AS both_held
    FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.product_id != b.product_id GROUP BY 1, 2
),
candidate AS (
    SELECT p.customer_id, pair.y, pair.x, pair.both_held, n.holders
    FROM p JOIN pair ON pair.x = p.product_id JOIN n ON n.product_id = p.product_id
    WHERE NOT EXISTS (FROM p own WHERE own.customer_id = p.customer_id AND own.product_id = pair.y)
)
SELECT customer_id, y AS product_id, x AS because_of, both_held / holders AS confidence
FROM candidate c
WHERE NOT EXISTS (
    FROM candidate d
    WHERE d.customer_id = c.customer_id
      AND (d.both_held * c.holders > c.both_held * d.holders
           OR (d.both_held * c.holders = c.both_held * d.holders AND (d.y, d.x) < (c.y, c.x)))
)
