-- Each delivered contact line once, the copy with the earliest load time.
SELECT Customer_ID, Campaign_ID, Promotion_Type, Sent_Date, Click_Status, Click_Date, src_file, src_line, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, src_line ORDER BY loaded_at) AS rn
    FROM interaction_rows
)
WHERE rn = 1
