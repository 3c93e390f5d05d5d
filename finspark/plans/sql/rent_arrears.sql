WITH i AS (
  SELECT *, CASE WHEN invoiced_ms > 100000 THEN DATE '1970-01-01' + CAST((invoiced_ms + 28800000) // 86400000 AS INTEGER) END AS invoice
  FROM instalments WHERE contract_id IN (SELECT contract_id FROM device_leases WHERE contract_type <> 2)),
claims AS (
  SELECT payer_id, MAX(invoiced) FILTER (WHERE invoice <= DATE '2019-12-31') AS owed,
    MAX(invoice) FILTER (WHERE invoiced IS NOT NULL AND invoice <= DATE '2019-12-31') AS invoice, MAX(CASE WHEN state = 1 THEN 1 ELSE 0 END) AS paid
  FROM i GROUP BY payer_id, contract_id, serial, period, CASE WHEN serial IS NULL THEN arap_id END)
SELECT payer_id, COUNT(*) AS open_claims, CAST(SUM(owed) AS DECIMAL(19,4)) AS owed, MIN(invoice) AS oldest_invoice
FROM claims WHERE owed IS NOT NULL AND paid = 0 GROUP BY payer_id
