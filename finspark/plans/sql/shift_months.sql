WITH d AS (SELECT contract_id, serial, term_months, (CASE WHEN start_ms > 100000 THEN DATE '1970-01-01' + CAST((start_ms + 28800000) // 86400000 AS INTEGER) END) AS s FROM device_leases)
SELECT contract_id, serial, CAST(s + to_months(term_months) AS DATE) AS plain_end, CAST(CASE WHEN s = last_day(s) THEN last_day(s + to_months(term_months)) ELSE s + to_months(term_months) END AS DATE) AS sticky_end
FROM d
