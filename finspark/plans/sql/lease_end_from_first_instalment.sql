WITH k AS (SELECT *, (CASE WHEN paid_ms > 100000 THEN DATE '1970-01-01' + CAST((paid_ms + 28800000) // 86400000 AS INTEGER) END) AS pd, (CASE WHEN invoiced_ms > 100000 THEN DATE '1970-01-01' + CAST((invoiced_ms + 28800000) // 86400000 AS INTEGER) END) AS idt FROM instalments
           WHERE period = 1 AND state = 1 AND paid_ms IS NOT NULL AND paid_ms <> 0),
first AS (SELECT contract_id, MAX(pd) AS paid_date,
                 MAX(CASE WHEN invoiced IS NOT NULL AND idt IS NOT NULL THEN idt END) AS invoice_date
          FROM k GROUP BY contract_id)
SELECT d.contract_id, d.serial, CAST(f.invoice_date + to_months(d.term_months) AS DATE) AS final_invoice,
       CAST(f.paid_date + to_months(d.term_months) AS DATE) AS final_payment
FROM device_leases d LEFT JOIN first f ON f.contract_id = d.contract_id
WHERE d.contract_type <> 2
