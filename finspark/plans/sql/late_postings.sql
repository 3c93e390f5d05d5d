WITH gl AS (SELECT DISTINCT voucher_id, bill_date, CAST(entered_at AS DATE) AS kd, debit, credit FROM gl_entries),
late AS (SELECT * FROM gl WHERE kd > CAST(date_trunc('month', bill_date) + INTERVAL 1 MONTH + INTERVAL 9 DAY AS DATE))
SELECT CAST(date_trunc('month', bill_date) AS DATE) AS month, COUNT(*) AS late_lines, CAST(SUM(debit) AS DECIMAL(19,4)) AS late_debit,
       CAST(SUM(credit) AS DECIMAL(19,4)) AS late_credit, CAST(MAX(kd - bill_date) AS INTEGER) AS max_delay_days
FROM late GROUP BY 1
