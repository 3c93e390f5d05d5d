WITH gl AS (SELECT DISTINCT * FROM gl_entries),
r AS (SELECT voucher_id,
             CASE WHEN NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.year = gl.year AND a.account_code = gl.account_code)
                    THEN 'unknown_account'
                  WHEN gl.year <> year(gl.bill_date) OR gl.period <> month(gl.bill_date) THEN 'date_mismatch'
                  WHEN gl.debit <> 0 AND gl.credit <> 0 THEN 'two_sided' END AS reason
      FROM gl)
SELECT voucher_id, reason FROM r WHERE reason IS NOT NULL
