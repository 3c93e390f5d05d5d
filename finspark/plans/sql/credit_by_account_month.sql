WITH gl AS (SELECT DISTINCT voucher_id, account_code, dept_code, bill_date, debit, credit FROM gl_entries)
SELECT account_code, dept_code, CAST(date_trunc('month', bill_date) AS DATE) AS month, CAST(SUM(debit) AS DECIMAL(19,4)) AS debit,
       CAST(SUM(credit) AS DECIMAL(19,4)) AS credit, COUNT(*) AS lines
FROM gl GROUP BY 1, 2, 3
