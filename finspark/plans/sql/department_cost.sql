WITH lines AS (
  SELECT DISTINCT voucher_id, account_code, bill_date, credit FROM gl_entries
  WHERE dept_code = 'K' AND bill_date >= DATE '2018-01-01' AND bill_date < DATE '2018-07-01'
),
chart AS (SELECT account_code, account_name FROM ledger_accounts WHERE year = 2018 AND by_dept),
q AS (SELECT l.* FROM lines l WHERE l.account_code IN (SELECT account_code FROM chart)),
shown AS (SELECT DISTINCT c.account_code, c.account_name FROM chart c WHERE c.account_code IN (SELECT account_code FROM q)),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2018-01-01', DATE '2018-07-01', INTERVAL 1 MONTH) t(m)),
cells AS (
  SELECT s.account_code, s.account_name, m.month,
         CAST(COALESCE((SELECT SUM(q.credit) FROM q WHERE q.account_code = s.account_code AND CAST(date_trunc('month', q.bill_date) AS DATE) = m.month), 0) AS DECIMAL(19,4)) AS credit
  FROM shown s CROSS JOIN months m
)
SELECT 'cell' AS row_kind, account_code, account_name, month, credit FROM cells
UNION ALL SELECT 'account_total', account_code, account_name, NULL, CAST(SUM(credit) AS DECIMAL(19,4)) FROM cells GROUP BY account_code, account_name
UNION ALL SELECT 'month_total', NULL, NULL, month, CAST(SUM(credit) AS DECIMAL(19,4)) FROM cells GROUP BY month
UNION ALL SELECT 'grand_total', NULL, NULL, NULL, CAST(SUM(credit) AS DECIMAL(19,4)) FROM cells HAVING COUNT(*) > 0
