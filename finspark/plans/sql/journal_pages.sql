WITH l AS (SELECT DISTINCT voucher_id, bill_date, debit, credit FROM gl_entries),
n AS (SELECT *, row_number() OVER (ORDER BY bill_date, voucher_id) AS position FROM l),
p AS (SELECT (position - 1) // 50 + 1 AS page, COUNT(*) AS lines, arg_min(voucher_id, position) AS first_voucher_id, arg_max(voucher_id, position) AS last_voucher_id,
        SUM(debit) AS debit, SUM(credit) AS credit FROM n GROUP BY 1),
c AS (SELECT *, SUM(debit) OVER (ORDER BY page) AS carried_debit, SUM(credit) OVER (ORDER BY page) AS carried_credit FROM p)
SELECT page, lines, first_voucher_id, last_voucher_id, CAST(carried_debit - debit AS DECIMAL(19,4)) AS brought_debit,
  CAST(carried_credit - credit AS DECIMAL(19,4)) AS brought_credit, CAST(debit AS DECIMAL(19,4)) AS debit, CAST(credit AS DECIMAL(19,4)) AS credit,
  CAST(carried_debit AS DECIMAL(19,4)) AS carried_debit, CAST(carried_credit AS DECIMAL(19,4)) AS carried_credit
FROM c
