-- Customers' attributes on every load day, looked up anew for each day, then
-- cut into runs of equal days.
WITH loaded AS (
    SELECT *, CAST(loaded_at AS DATE) AS day FROM (<<recovered_holdings>>)
    WHERE customer_id IN (SELECT customer_id FROM (<<silver_holdings>>))
),
days AS (SELECT DISTINCT customer_id, day FROM loaded),
given AS (
    SELECT customer_id, attribute, value, day, loaded_at, src_file, src_line
    FROM (SELECT customer_id, day, loaded_at, src_file, src_line, city, gender, marital_status, preferred_channel FROM loaded)
    UNPIVOT (value FOR attribute IN (city, gender, marital_status, preferred_channel))
),
first_days AS (SELECT customer_id, attribute, min(day) AS first_day FROM given GROUP BY ALL),
known AS (
    SELECT * FROM (
        SELECT d.customer_id, d.day, g.attribute, g.value,
               row_number() OVER (PARTITION BY d.customer_id, d.day, g.attribute ORDER BY g.loaded_at DESC, g.src_file, g.src_line) AS rn
        FROM days d JOIN first_days f ON f.customer_id = d.customer_id
        JOIN given g ON g.customer_id = d.customer_id AND g.attribute = f.attribute AND g.day <= greatest(d.day, f.first_day)
    ) WHERE rn = 1
),
wide AS (
    SELECT d.customer_id, d.day,
           max(value) FILTER (WHERE attribute = 'city') AS city, max(value) FILTER (WHERE attribute = 'gender') AS gender,
           max(value) FILTER (WHERE attribute = 'marital_status') AS marital_status,
           max(value) FILTER (WHERE attribute = 'preferred_channel') AS preferred_channel
    FROM days d LEFT JOIN known k ON k.customer_id = d.customer_id AND k.day = d.day GROUP BY ALL
),
starts AS (
    SELECT *, row(city, gender, marital_status, preferred_channel) IS DISTINCT FROM
              lag(row(city, gender, marital_status, preferred_channel)) OVER (PARTITION BY customer_id ORDER BY day) AS new
    FROM wide
)
SELECT customer_id, day AS valid_from, CAST(lead(day) OVER (PARTITION BY customer_id ORDER BY day) - 1 AS DATE) AS valid_to,
       <<tc:city>> AS city, <<tc:gender>> AS gender, <<tc:marital_status>> AS marital_status, <<tc:preferred_channel>> AS preferred_channel
FROM starts WHERE new
