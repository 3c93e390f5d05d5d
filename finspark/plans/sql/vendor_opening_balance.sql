WITH gl AS (SELECT DISTINCT voucher_id, year, account_code, vendor_code, debit, credit FROM gl_entries
            WHERE vendor_code IS NOT NULL AND bill_date < DATE '2019-01-01')
SELECT vendor_code, CAST(SUM(credit - debit) AS DECIMAL(19,4)) AS opening, COUNT(*) AS lines FROM gl
WHERE EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.year = gl.year AND a.account_code = gl.account_code AND a.account_name = '人民币')
GROUP BY vendor_code
