WITH gl AS (SELECT DISTINCT * FROM gl_entries),
june AS (SELECT * FROM gl WHERE bill_date >= DATE '2019-06-01' AND bill_date < DATE '2019-07-01'),
chart AS (SELECT DISTINCT account_code FROM ledger_accounts WHERE year = 2019),
postings AS (
  SELECT g.vendor_code, g.debit, g.credit FROM june g JOIN ledger_accounts a ON a.year = g.year AND a.account_code = g.account_code
  JOIN suppliers s ON s.vendor_code = g.vendor_code),
booked AS (
  SELECT g.dept_code, g.account_code, SUM(g.credit) AS credit FROM june g
  JOIN (SELECT DISTINCT account_code FROM ledger_accounts WHERE year = 2019 AND by_dept) a ON a.account_code = g.account_code
  JOIN departments d ON d.dept_code = g.dept_code AND d.is_leaf GROUP BY ALL),
depts AS (SELECT dept_code, SUM(credit) AS credit FROM booked GROUP BY ALL HAVING SUM(credit) <> 0)
SELECT 'ledger' AS report, (SELECT COUNT(*) FROM gl) AS report_rows,
  CAST(COALESCE(SUM(debit), 0) AS DECIMAL(19,4)) AS debit, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(19,4)) AS credit FROM june
UNION ALL
SELECT 'trial_balance', (SELECT COUNT(*) FROM chart) + (SELECT COUNT(*) > 0 FROM gl WHERE bill_date < DATE '2019-07-01'
    AND COALESCE(account_code NOT IN (SELECT account_code FROM chart), true))::INT,
  CAST(COALESCE(SUM(debit), 0) AS DECIMAL(19,4)), CAST(COALESCE(SUM(credit), 0) AS DECIMAL(19,4)) FROM june
UNION ALL
SELECT 'expenses', 2 * (SELECT COUNT(*) FROM booked WHERE credit <> 0) + 2 * COUNT(*), NULL, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(19,4)) FROM depts
UNION ALL
SELECT 'payables', COUNT(*) + 2 * COUNT(DISTINCT vendor_code),
  CAST(COALESCE(SUM(debit), 0) AS DECIMAL(19,4)), CAST(COALESCE(SUM(credit), 0) AS DECIMAL(19,4)) FROM postings
