WITH gl AS (SELECT DISTINCT voucher_id, vendor_code, account_code, bill_date, CAST(entered_at AS DATE) AS keyed, credit - debit AS amount
            FROM gl_entries WHERE vendor_code IS NOT NULL AND account_code LIKE '2202%'),
months AS (
  SELECT vendor_code, account_code, CAST(unnest(generate_series(date_trunc('month', MIN(bill_date)), TIMESTAMP '2019-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM gl GROUP BY vendor_code, account_code)
SELECT m.vendor_code, m.account_code, m.month, CAST(SUM(amount) AS DECIMAL(19,4)) AS closing,
  CAST(COALESCE(SUM(amount) FILTER (keyed < m.month + INTERVAL 1 MONTH + INTERVAL 10 DAY), 0) AS DECIMAL(19,4)) AS at_close,
  CAST(SUM(amount) - COALESCE(SUM(amount) FILTER (keyed < m.month + INTERVAL 1 MONTH + INTERVAL 10 DAY), 0) AS DECIMAL(19,4)) AS late_change
FROM months m JOIN gl ON gl.vendor_code = m.vendor_code AND gl.account_code = m.account_code AND gl.bill_date < m.month + INTERVAL 1 MONTH
GROUP BY ALL
