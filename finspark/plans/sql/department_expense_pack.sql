WITH chart AS (SELECT DISTINCT account_code, account_name FROM ledger_accounts WHERE year = 2018 AND by_dept),
lines AS (
  SELECT DISTINCT g.voucher_id, d.dept_code, d.dept_name, c.account_code, c.account_name, CAST(date_trunc('month', g.bill_date) AS DATE) AS month, g.credit
  FROM gl_entries g JOIN departments d ON g.dept_code = d.dept_code AND d.is_leaf JOIN chart c ON g.account_code = c.account_code
  WHERE g.bill_date >= DATE '2018-01-01' AND g.bill_date < DATE '2018-07-01'),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2018-01-01', DATE '2018-07-01', INTERVAL 1 MONTH) t(m)),
shown AS (SELECT DISTINCT dept_code, dept_name, account_code, account_name FROM lines),
cells AS (
  SELECT s.dept_code, s.dept_name, s.account_code, s.account_name, m.month, COALESCE(SUM(l.credit), 0) AS credit
  FROM shown s CROSS JOIN months m LEFT JOIN lines l ON l.dept_code = s.dept_code AND l.account_code = s.account_code AND l.month = m.month
  GROUP BY ALL),
a AS (SELECT dept_code, dept_name, account_code, account_name, SUM(credit) AS credit FROM cells GROUP BY ALL),
d AS (SELECT dept_code, dept_name, SUM(credit) AS credit FROM cells GROUP BY ALL),
found AS (
  SELECT c.dept_code, c.dept_name, 'cell' AS row_kind, c.account_code, c.account_name, c.month, c.credit
  FROM cells c JOIN a ON a.dept_code = c.dept_code AND a.account_code = c.account_code AND a.credit <> 0
  UNION ALL SELECT dept_code, dept_name, 'account_total', account_code, account_name, NULL, credit FROM a WHERE credit <> 0
  UNION ALL SELECT c.dept_code, c.dept_name, 'month_total', NULL, NULL, c.month, SUM(c.credit) FROM cells c JOIN d ON d.dept_code = c.dept_code AND d.credit <> 0 GROUP BY ALL
  UNION ALL SELECT dept_code, dept_name, 'grand_total', NULL, NULL, NULL, credit FROM d WHERE credit <> 0)
SELECT dept_code, dept_name, row_kind, account_code, account_name, month, CAST(credit AS DECIMAL(19,4)) AS credit FROM found
