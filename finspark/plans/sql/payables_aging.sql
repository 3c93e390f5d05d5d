WITH lines AS (
  SELECT DISTINCT voucher_id, vendor_code, debit, credit, DATE '2019-12-31' - bill_date AS age FROM gl_entries
  WHERE vendor_code IS NOT NULL AND account_code LIKE '2202%' AND bill_date <= DATE '2019-12-31'),
s AS (
  SELECT vendor_code, SUM(credit - debit) AS balance,
    SUM(CASE WHEN credit > 0 AND age <= 30 THEN credit ELSE 0 END) AS c30,
    SUM(CASE WHEN credit > 0 AND age <= 60 THEN credit ELSE 0 END) AS c60,
    SUM(CASE WHEN credit > 0 AND age <= 90 THEN credit ELSE 0 END) AS c90
  FROM lines GROUP BY vendor_code),
p AS (SELECT *, CASE WHEN balance > 0 THEN LEAST(c30, balance) ELSE 0 END AS p30,
  CASE WHEN balance > 0 THEN LEAST(c60, balance) ELSE 0 END AS p60,
  CASE WHEN balance > 0 THEN LEAST(c90, balance) ELSE 0 END AS p90 FROM s)
SELECT vendor_code, CAST(balance AS DECIMAL(19,4)) AS balance, CAST(p30 AS DECIMAL(19,4)) AS days_0_30,
  CAST(p60 - p30 AS DECIMAL(19,4)) AS days_31_60, CAST(p90 - p60 AS DECIMAL(19,4)) AS days_61_90,
  CAST(CASE WHEN balance > 0 THEN balance - p90 ELSE 0 END AS DECIMAL(19,4)) AS older
FROM p
