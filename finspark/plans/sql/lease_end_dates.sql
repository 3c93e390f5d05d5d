WITH d AS (SELECT contract_id, serial, term_months, (CASE WHEN signed_ms > 100000 THEN DATE '1970-01-01' + CAST((signed_ms + 28800000) // 86400000 AS INTEGER) END) AS s FROM device_leases)
SELECT contract_id, serial, s AS signed_date, CAST(CASE WHEN s = last_day(s) THEN last_day(s + to_months(term_months + 1)) ELSE s + to_months(term_months + 1) END AS DATE) AS final_invoice,
       CAST(CASE WHEN s = last_day(s) THEN last_day(s + to_months(term_months)) ELSE s + to_months(term_months) END AS DATE) AS final_payment
FROM d
