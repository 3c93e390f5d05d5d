WITH k AS (SELECT *, (CASE WHEN paid_ms > 100000 THEN DATE '1970-01-01' + CAST((paid_ms + 28800000) // 86400000 AS INTEGER) END) AS pd, (CASE WHEN invoiced_ms > 100000 THEN DATE '1970-01-01' + CAST((invoiced_ms + 28800000) // 86400000 AS INTEGER) END) AS idt FROM instalments
           WHERE period BETWEEN 1 AND 36)
SELECT d.contract_id, d.serial, k.period,
       MAX(CASE WHEN k.state = 1 THEN k.pd END) AS paid_date,
       MAX(CASE WHEN k.invoiced IS NOT NULL AND k.idt IS NOT NULL THEN k.idt END) AS invoice_date,
       MAX(CASE WHEN k.invoiced IS NOT NULL AND k.idt IS NOT NULL THEN k.invoiced END) AS invoiced,
       MAX(CASE WHEN k.state = 1 THEN k.received END) AS received
FROM device_leases d JOIN k ON k.contract_id = d.contract_id AND k.serial = d.serial
GROUP BY d.contract_id, d.serial, k.period
