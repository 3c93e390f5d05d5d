WITH accts AS (SELECT DISTINCT account_code FROM ledger_accounts WHERE year = 2019 AND by_dept),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 MONTH) t(m)),
gl AS (SELECT DISTINCT voucher_id, account_code, bill_date, credit FROM gl_entries
       WHERE bill_date >= DATE '2019-01-01' AND bill_date < DATE '2020-01-01')
SELECT a.account_code, m.month, CAST(COALESCE(SUM(gl.credit), 0) AS DECIMAL(19,4)) AS credit, COUNT(gl.voucher_id) AS lines
FROM accts a CROSS JOIN months m
LEFT JOIN gl ON gl.account_code = a.account_code AND CAST(date_trunc('month', gl.bill_date) AS DATE) = m.month
GROUP BY a.account_code, m.month
