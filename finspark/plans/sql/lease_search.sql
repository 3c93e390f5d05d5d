WITH d AS (SELECT *, (CASE WHEN start_ms > 100000 THEN DATE '1970-01-01' + CAST((start_ms + 28800000) // 86400000 AS INTEGER) END) AS start_date FROM device_leases WHERE contract_type <> 2),
hits AS (SELECT * FROM d WHERE start_date BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
           AND (contains(contract_no, '华') OR contains(manual_no, '华') OR contains(customer, '华')
                OR contains(agent, '华') OR contains(serial, '华')))
SELECT CAST(row_number() OVER (ORDER BY start_ms DESC, contract_id, serial) AS INTEGER) AS position,
       contract_id, serial, start_date, customer
FROM hits
