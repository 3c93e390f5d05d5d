WITH gl AS (SELECT DISTINCT voucher_id, year, account_code, dept_code, credit FROM gl_entries
            WHERE bill_date >= DATE '2019-01-01' AND bill_date < DATE '2020-01-01'),
q AS (SELECT gl.dept_code, a.account_class, gl.credit FROM gl
      JOIN (SELECT DISTINCT year, account_code, account_class FROM ledger_accounts) a
        ON a.year = gl.year AND a.account_code = gl.account_code)
SELECT 'cell' AS row_kind, dept_code, account_class, CAST(SUM(credit) AS DECIMAL(19,4)) AS credit FROM q GROUP BY dept_code, account_class
UNION ALL SELECT 'dept_total', dept_code, NULL, CAST(SUM(credit) AS DECIMAL(19,4)) FROM q GROUP BY dept_code
UNION ALL SELECT 'class_total', NULL, account_class, CAST(SUM(credit) AS DECIMAL(19,4)) FROM q GROUP BY account_class
UNION ALL SELECT 'grand_total', NULL, NULL, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(19,4)) FROM q
