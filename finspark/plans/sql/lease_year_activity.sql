WITH dev AS (SELECT contract_id, serial FROM device_leases WHERE contract_type <> 2),
k AS (SELECT *, (CASE WHEN paid_ms > 100000 THEN DATE '1970-01-01' + CAST((paid_ms + 28800000) // 86400000 AS INTEGER) END) AS pd, (CASE WHEN invoiced_ms > 100000 THEN DATE '1970-01-01' + CAST((invoiced_ms + 28800000) // 86400000 AS INTEGER) END) AS idt FROM instalments
      WHERE state = 1 AND paid_ms IS NOT NULL AND paid_ms <> 0),
act AS (
  SELECT d.contract_id, d.serial,
         COUNT(CASE WHEN year(k.idt) = 2019 THEN 1 END) AS year_invoices,
         COUNT(DISTINCT CASE WHEN year(k.idt) = 2019 THEN month(k.idt) END) AS year_months,
         CAST(SUM(k.invoiced) AS DECIMAL(19,4)) AS total_invoiced
  FROM dev d JOIN k ON k.contract_id = d.contract_id
  GROUP BY d.contract_id, d.serial
)
SELECT contract_id, serial, year_invoices, year_months, total_invoiced FROM act
