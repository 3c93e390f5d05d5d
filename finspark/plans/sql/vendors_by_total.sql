WITH pay AS (SELECT DISTINCT voucher_id, account_code, vendor_code, credit FROM gl_entries
             WHERE vendor_code IS NOT NULL AND starts_with(account_code, '2202')
               AND bill_date >= DATE '2019-01-01' AND bill_date < DATE '2020-01-01'),
p AS (SELECT account_code, vendor_code, SUM(credit) AS vendor_total FROM pay GROUP BY 1, 2),
a AS (SELECT account_code, SUM(vendor_total) AS account_total FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY a.account_total DESC, p.account_code, p.vendor_total DESC, p.vendor_code) AS INTEGER) AS position,
       p.account_code, p.vendor_code, CAST(a.account_total AS DECIMAL(19,4)) AS account_total, CAST(p.vendor_total AS DECIMAL(19,4)) AS vendor_total
FROM p JOIN a ON a.account_code = p.account_code
