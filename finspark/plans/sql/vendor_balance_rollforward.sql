WITH pay AS (SELECT DISTINCT voucher_id, account_code, vendor_code, bill_date, debit, credit FROM gl_entries
            WHERE vendor_code IS NOT NULL AND starts_with(account_code, '2202')),
m AS (SELECT vendor_code, CAST(date_trunc('month', bill_date) AS DATE) AS month, SUM(debit) AS d, SUM(credit) AS c FROM pay GROUP BY 1, 2),
f AS (SELECT vendor_code, MIN(month) AS first_month FROM m GROUP BY 1),
grid AS (SELECT vendor_code, CAST(unnest(generate_series(CAST(first_month AS TIMESTAMP), TIMESTAMP '2019-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM f),
d AS (SELECT g.vendor_code, g.month, COALESCE(m.d, 0) AS debit, COALESCE(m.c, 0) AS credit
      FROM grid g LEFT JOIN m ON m.vendor_code = g.vendor_code AND m.month = g.month),
r AS (SELECT *, SUM(credit - debit) OVER (PARTITION BY vendor_code ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing FROM d)
SELECT vendor_code, month, CAST(closing - credit + debit AS DECIMAL(19,4)) AS opening, CAST(debit AS DECIMAL(19,4)) AS debit, CAST(credit AS DECIMAL(19,4)) AS credit,
       CAST(closing AS DECIMAL(19,4)) AS closing
FROM r
