WITH dev AS (SELECT contract_id, serial FROM device_leases WHERE contract_type <> 2),
k AS (SELECT *, (CASE WHEN paid_ms > 100000 THEN DATE '1970-01-01' + CAST((paid_ms + 28800000) // 86400000 AS INTEGER) END) AS pd, (CASE WHEN invoiced_ms > 100000 THEN DATE '1970-01-01' + CAST((invoiced_ms + 28800000) // 86400000 AS INTEGER) END) AS idt FROM instalments
      WHERE state = 1 AND paid_ms IS NOT NULL AND paid_ms <> 0),
sched AS (
  SELECT d.contract_id, d.serial, k.period, MAX(k.pd) AS paid_date,
         MAX(CASE WHEN k.invoiced IS NOT NULL AND k.idt IS NOT NULL THEN k.idt END) AS invoice_date,
         MAX(CASE WHEN k.invoiced IS NOT NULL AND k.idt IS NOT NULL THEN k.invoiced END) AS invoiced,
         MAX(k.received) AS received
  FROM dev d JOIN k ON k.contract_id = d.contract_id
  WHERE k.period BETWEEN 1 AND 36
  GROUP BY d.contract_id, d.serial, k.period
)
SELECT DISTINCT contract_id, serial FROM sched
WHERE contains(strftime(paid_date, '%Y-%m-%d'), '2019-03') OR contains(strftime(invoice_date, '%Y-%m-%d'), '2019-03')
