-- Quality profile of every raw text column except src_file.
WITH v AS (
    SELECT 'holding_rows' AS table_name, unnest(['ProductID', 'ProductType', 'ProductName', 'AcquisitionDate', 'CustomerID', 'CustomerName',
        'TotalAccountBalance', 'TotalLiabilities', 'PreferredChannel', 'dob', 'city', 'gender', 'income', 'joinDate', 'maritalStatus']) AS column_name,
        unnest([ProductID, ProductType, ProductName, AcquisitionDate, CustomerID, CustomerName, TotalAccountBalance, TotalLiabilities,
        PreferredChannel, dob, city, gender, income, joinDate, maritalStatus]) AS value
    FROM holding_rows
    UNION ALL
    SELECT 'campaign_rows', unnest(['CampaignID', 'Name', 'LaunchDate', 'Budget', 'Channel', 'Status']),
        unnest([CampaignID, Name, LaunchDate, Budget, Channel, Status]) FROM campaign_rows
    UNION ALL
    SELECT 'interaction_rows', unnest(['Customer_ID', 'Campaign_ID', 'Promotion_Type', 'Sent_Date', 'Click_Status', 'Click_Date']),
        unnest([Customer_ID, Campaign_ID, Promotion_Type, Sent_Date, Click_Status, Click_Date]) FROM interaction_rows
)
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE lower(trim(value)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999')) AS junk,
       count(*) FILTER (WHERE value <> trim(value)) AS padded,
       count(DISTINCT value) AS distinct_values
FROM v GROUP BY 1, 2
