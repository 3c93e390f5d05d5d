WITH pay AS (SELECT DISTINCT voucher_id, account_code, vendor_code, bill_date, debit, credit FROM gl_entries
            WHERE vendor_code IS NOT NULL AND starts_with(account_code, '2202'))
SELECT voucher_id, vendor_code, bill_date,
       CAST(SUM(credit - debit) OVER (PARTITION BY vendor_code ORDER BY bill_date, voucher_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(19,4)) AS balance
FROM pay
