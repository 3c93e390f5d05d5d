SELECT contract_id, serial, (CASE WHEN signed_ms > 100000 THEN DATE '1970-01-01' + CAST((signed_ms + 28800000) // 86400000 AS INTEGER) END) AS signed_date, (CASE WHEN start_ms > 100000 THEN DATE '1970-01-01' + CAST((start_ms + 28800000) // 86400000 AS INTEGER) END) AS start_date
FROM device_leases
