WITH people AS (SELECT person_code, person_name, dept_code FROM staff WHERE dept_code IS NOT NULL),
chart AS (SELECT account_code, account_name FROM ledger_accounts WHERE year = 2018 AND by_person),
gl AS (SELECT DISTINCT voucher_id, account_code, person_code, dept_code, credit FROM gl_entries
       WHERE bill_date >= DATE '2018-01-01' AND bill_date < DATE '2018-07-01'),
q AS (SELECT gl.* FROM gl
      WHERE gl.account_code IN (SELECT account_code FROM chart)
        AND EXISTS (SELECT 1 FROM people p WHERE p.person_code = gl.person_code AND p.dept_code = gl.dept_code)),
shown AS (SELECT account_code, account_name FROM chart WHERE account_code IN (SELECT account_code FROM q)),
cells AS (SELECT s.account_code, s.account_name, p.person_code, p.person_name, p.dept_code,
                 CAST(COALESCE((SELECT SUM(q.credit) FROM q WHERE q.account_code = s.account_code AND q.person_code = p.person_code), 0) AS DECIMAL(19,4)) AS credit
          FROM shown s CROSS JOIN people p)
SELECT 'cell' AS row_kind, account_code, account_name, person_code, person_name, dept_code, credit FROM cells
UNION ALL SELECT 'account_total', account_code, account_name, NULL, NULL, NULL, CAST(SUM(credit) AS DECIMAL(19,4)) FROM cells GROUP BY account_code, account_name
UNION ALL SELECT 'person_total', NULL, NULL, person_code, person_name, dept_code, CAST(SUM(credit) AS DECIMAL(19,4)) FROM cells GROUP BY person_code, person_name, dept_code
UNION ALL SELECT 'grand_total', NULL, NULL, NULL, NULL, NULL, CAST(SUM(credit) AS DECIMAL(19,4)) FROM cells HAVING COUNT(*) > 0
