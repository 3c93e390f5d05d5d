WITH gl AS (SELECT DISTINCT voucher_id, bill_date, debit, credit FROM gl_entries WHERE vendor_code = '00000001'),
r AS (SELECT row_number() OVER (ORDER BY bill_date DESC, voucher_id DESC) AS position, * FROM gl)
SELECT CAST(position AS INTEGER) AS position, voucher_id, bill_date, debit, credit FROM r
WHERE position BETWEEN 101 AND 150
