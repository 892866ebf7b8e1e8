-- Every raw holdings row typed and standardised; repeats kept.
SELECT
    upper(trim(ProductID)) AS product_id,
    CASE WHEN regexp_full_match(trim(AcquisitionDate), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2})?|\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}-\d{1,2}-\d{4}')
         THEN CAST(try_strptime(trim(AcquisitionDate), ['%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d', '%d-%m-%Y']) AS DATE) END AS acquisition_date,
    CASE WHEN regexp_full_match(upper(trim(CustomerID)), 'C[0-9]{9}') THEN upper(trim(CustomerID)) END AS customer_id,
    CASE WHEN lower(trim(CustomerName)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other') THEN NULL
         ELSE trim(CustomerName) END AS customer_name,
    TRY_CAST(replace(trim(TotalAccountBalance), ',', '') AS DECIMAL(12, 2)) AS total_account_balance,
    TRY_CAST(replace(trim(TotalLiabilities), ',', '') AS DECIMAL(12, 2)) AS total_liabilities,
    CASE WHEN lower(trim(PreferredChannel)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other') THEN NULL
         ELSE lower(trim(PreferredChannel)) END AS preferred_channel,
    CASE WHEN regexp_full_match(trim(dob), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2})?|\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}-\d{1,2}-\d{4}')
         THEN CAST(try_strptime(trim(dob), ['%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d', '%d-%m-%Y']) AS DATE) END AS date_of_birth,
    CASE WHEN lower(trim(city)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other') THEN NULL
         ELSE lower(trim(city)) END AS city,
    CASE WHEN lower(trim(gender)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999') THEN NULL
         ELSE lower(trim(gender)) END AS gender,
    TRY_CAST(replace(trim(income), ',', '') AS DECIMAL(12, 2)) AS income,
    CASE WHEN regexp_full_match(trim(joinDate), '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2})?|\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}-\d{1,2}-\d{4}')
         THEN CAST(try_strptime(trim(joinDate), ['%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d', '%d-%m-%Y']) AS DATE) END AS join_date,
    CASE WHEN lower(trim(maritalStatus)) IN ('', 'null', 'nan', 'undefined', 'unknown', 'error', '???', '-9999', '999999999', 'other') THEN NULL
         ELSE lower(trim(maritalStatus)) END AS marital_status,
    CASE upper(trim(ProductID)) WHEN 'P001' THEN 'term deposit' WHEN 'P002' THEN 'savings account' WHEN 'P003' THEN 'term credit card'
         WHEN 'P004' THEN 'term home loan' WHEN 'P005' THEN 'term premium account' END AS product_type,
    CASE upper(trim(ProductID)) WHEN 'P001' THEN 'saver premium' WHEN 'P002' THEN 'saver basic' WHEN 'P003' THEN 'rewards plus'
         WHEN 'P004' THEN 'variable home loan' WHEN 'P005' THEN 'membership premium' END AS product_name,
    src_file, src_line, loaded_at
FROM holding_rows
