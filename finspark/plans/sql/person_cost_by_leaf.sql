WITH leaf AS (SELECT a.* FROM ledger_accounts a
              WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts c
                                WHERE c.year = a.year AND c.level > 1 AND c.account_code <> a.account_code
                                  AND substr(c.account_code, 1, 2 * c.level) = a.account_code)),
elig AS (SELECT * FROM leaf WHERE by_person AND account_class IN ('资产', '负债', '损益')),
names AS (SELECT DISTINCT account_name FROM elig WHERE year = 2018),
gl AS (SELECT DISTINCT voucher_id, year, account_code, person_code, credit FROM gl_entries
       WHERE bill_date >= DATE '2018-01-01' AND bill_date < DATE '2018-07-01'),
q AS (SELECT e.account_name, gl.person_code, gl.credit FROM gl JOIN elig e ON e.year = gl.year AND e.account_code = gl.account_code),
cells AS (SELECT n.account_name, s.person_code,
                 CAST(COALESCE((SELECT SUM(q.credit) FROM q WHERE q.account_name = n.account_name AND q.person_code = s.person_code), 0) AS DECIMAL(19,4)) AS credit
          FROM names n CROSS JOIN staff s)
SELECT 'cell' AS row_kind, account_name, person_code, credit FROM cells
UNION ALL SELECT 'person_total', NULL, person_code, CAST(SUM(credit) AS DECIMAL(19,4)) FROM cells GROUP BY person_code
