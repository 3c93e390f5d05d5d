WITH gl AS (SELECT DISTINCT voucher_id, account_code, bill_date, credit FROM gl_entries
            WHERE bill_date >= DATE '2019-01-01' AND bill_date < DATE '2020-01-01')
SELECT account_code,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 1 THEN credit END), 0) AS DECIMAL(19,4)) AS m01,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 2 THEN credit END), 0) AS DECIMAL(19,4)) AS m02,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 3 THEN credit END), 0) AS DECIMAL(19,4)) AS m03,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 4 THEN credit END), 0) AS DECIMAL(19,4)) AS m04,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 5 THEN credit END), 0) AS DECIMAL(19,4)) AS m05,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 6 THEN credit END), 0) AS DECIMAL(19,4)) AS m06,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 7 THEN credit END), 0) AS DECIMAL(19,4)) AS m07,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 8 THEN credit END), 0) AS DECIMAL(19,4)) AS m08,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 9 THEN credit END), 0) AS DECIMAL(19,4)) AS m09,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 10 THEN credit END), 0) AS DECIMAL(19,4)) AS m10,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 11 THEN credit END), 0) AS DECIMAL(19,4)) AS m11,
       CAST(COALESCE(SUM(CASE WHEN month(bill_date) = 12 THEN credit END), 0) AS DECIMAL(19,4)) AS m12
FROM gl GROUP BY account_code
