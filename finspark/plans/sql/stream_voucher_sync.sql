SELECT DISTINCT voucher_id, bill_date, account_code, debit, credit, dept_code, person_code,
       vendor_code, entered_at, CAST(date_trunc('month', bill_date) AS DATE) AS month
FROM gl_entries
