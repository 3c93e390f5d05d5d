WITH fact AS (
  SELECT g.voucher_id, g.sign || '-' || CASE WHEN length(CAST(g.number AS VARCHAR)) >= 4 THEN CAST(g.number AS VARCHAR) ELSE lpad(CAST(g.number AS VARCHAR), 4, '0') END AS voucher_no, g.bill_date, g.memo,
         g.account_code, a.account_name, g.vendor_code, s.vendor_name, g.debit, g.credit,
         s.terms_code, s.terms_name
  FROM (SELECT DISTINCT voucher_id, sign, number, bill_date, year, memo, account_code, vendor_code, debit, credit
        FROM gl_entries WHERE vendor_code IS NOT NULL) g
  JOIN ledger_accounts a ON a.year = g.year AND a.account_code = g.account_code
  JOIN suppliers s ON s.vendor_code = g.vendor_code
)
SELECT voucher_id, voucher_no, bill_date, memo, account_code, account_name, vendor_code, vendor_name, debit, credit, terms_code, terms_name FROM fact
