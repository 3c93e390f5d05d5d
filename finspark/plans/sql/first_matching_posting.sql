SELECT DISTINCT voucher_id, bill_date, vendor_code, credit FROM gl_entries
WHERE account_code = '220202' AND credit >= 5000
ORDER BY bill_date, voucher_id LIMIT 1
