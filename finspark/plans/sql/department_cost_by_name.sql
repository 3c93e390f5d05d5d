WITH names AS (SELECT DISTINCT account_name FROM ledger_accounts WHERE year = 2018 AND by_dept),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2018-01-01', DATE '2018-07-01', INTERVAL 1 MONTH) t(m)),
gl AS (SELECT DISTINCT voucher_id, year, account_code, bill_date, credit FROM gl_entries
       WHERE dept_code = 'K' AND bill_date >= DATE '2018-01-01' AND bill_date < DATE '2018-07-01'),
q AS (SELECT a.account_name, CAST(date_trunc('month', gl.bill_date) AS DATE) AS month, gl.credit
      FROM gl JOIN ledger_accounts a ON a.year = gl.year AND a.account_code = gl.account_code AND a.by_dept),
cells AS (SELECT n.account_name, m.month,
                 CAST(COALESCE((SELECT SUM(q.credit) FROM q WHERE q.account_name = n.account_name AND q.month = m.month), 0) AS DECIMAL(19,4)) AS credit
          FROM names n CROSS JOIN months m)
SELECT 'cell' AS row_kind, account_name, month, credit FROM cells
UNION ALL SELECT 'month_total', NULL, month, CAST(SUM(credit) AS DECIMAL(19,4)) FROM cells GROUP BY month
