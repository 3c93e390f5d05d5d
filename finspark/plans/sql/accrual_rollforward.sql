WITH l AS (
  SELECT vendor_code, CAST(date_trunc('month', receipt_date) AS DATE) AS received,
    CASE WHEN settled_date IS NOT NULL OR booked_date IS NOT NULL THEN CAST(greatest(date_trunc('month', receipt_date),
      date_trunc('month', least(COALESCE(settled_date, booked_date), COALESCE(booked_date, settled_date)))) AS DATE) END AS cleared_in,
    CAST(round(CASE WHEN contains(COALESCE(order_no, ''), 'WO') THEN COALESCE(process_fee, 0) * (100 + COALESCE(CAST(trunc(subcontract_tax_rate) AS BIGINT), 0)) * 0.01
      ELSE COALESCE(gross, 0) END, 4) AS DECIMAL(19,4)) AS amount
  FROM receipt_lines WHERE warehouse_name <> '资产仓'),
m AS (SELECT vendor_code, CAST(unnest(generate_series(MIN(received), TIMESTAMP '2019-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM l GROUP BY vendor_code)
SELECT m.vendor_code, m.month,
  CAST(SUM(CASE WHEN received < month THEN amount ELSE 0 END) - SUM(CASE WHEN cleared_in < month THEN amount ELSE 0 END) AS DECIMAL(19,4)) AS opening,
  CAST(SUM(CASE WHEN received = month THEN amount ELSE 0 END) AS DECIMAL(19,4)) AS accrued,
  CAST(SUM(CASE WHEN cleared_in = month THEN amount ELSE 0 END) AS DECIMAL(19,4)) AS cleared,
  CAST(SUM(CASE WHEN cleared_in IS NULL OR cleared_in > month THEN amount ELSE 0 END) AS DECIMAL(19,4)) AS closing,
  COUNT(*) FILTER (cleared_in IS NULL OR cleared_in > month) AS open_lines
FROM m JOIN l ON l.vendor_code = m.vendor_code AND l.received <= m.month GROUP BY m.vendor_code, m.month
