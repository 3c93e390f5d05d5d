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
),
dc AS (
  SELECT model, serial, s, n,
         CASE WHEN n = 0 THEN NULL
              WHEN s >= 0 THEN (2 * s + n) // (2 * n)
              ELSE -((2 * (-s) + n) // (2 * n)) END AS avg_micro,
         mo_number, ns_number
  FROM (SELECT model, serial, CAST(SUM(cost * 1000000) AS HUGEINT) AS s, COUNT(cost) AS n,
               MAX(mo_number) AS mo_number, MAX(ns_number) AS ns_number
        FROM stock_txns GROUP BY model, serial)
),
lc AS (
  SELECT a.contract_id, a.serial, l.model, CAST(l.term_months // 12 AS VARCHAR) || '年' || CASE WHEN l.term_months % 12 <> 0 THEN CAST(l.term_months AS VARCHAR) ELSE '' END || '期' AS term_label,
         a.year_months, CAST(CAST(dc.avg_micro AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(18,6)) AS device_cost,
         CASE WHEN dc.avg_micro IS NULL THEN NULL
              WHEN dc.avg_micro >= 0 THEN (dc.avg_micro * 100 + 18000000) // 36000000
              ELSE -((-dc.avg_micro * 100 + 18000000) // 36000000) END AS monthly_cents
  FROM act a JOIN device_leases l ON l.contract_id = a.contract_id AND l.serial = a.serial
  LEFT JOIN dc ON dc.model = l.model AND dc.serial = l.serial
),
lc2 AS (SELECT *, CAST(CAST(monthly_cents AS DECIMAL(24,0)) * 0.01 AS DECIMAL(19,2)) AS monthly FROM lc),
lc3 AS (SELECT *, CAST(round(year_months * monthly, 2) AS DECIMAL(19,2)) AS year_cost FROM lc2),
cost AS (SELECT *, CAST(round(year_cost * 0.9, 2) AS DECIMAL(19,2)) AS reduced FROM lc3)
SELECT c.contract_id, c.serial, l.contract_no, l.customer, l.agent, (CASE WHEN l.start_ms > 100000 THEN DATE '1970-01-01' + CAST((l.start_ms + 28800000) // 86400000 AS INTEGER) END) AS start_date,
       a.year_invoices, c.year_months, a.total_invoiced, c.term_label, c.device_cost, c.monthly, c.year_cost, c.reduced
FROM cost c JOIN device_leases l ON l.contract_id = c.contract_id AND l.serial = c.serial
JOIN act a ON a.contract_id = c.contract_id AND a.serial = c.serial
