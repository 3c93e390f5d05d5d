WITH d AS (SELECT agent_id, contract_id, serial, amount, DATE '1970-01-01' + CAST((start_ms + 28800000) // 86400000 AS INTEGER) AS start_date,
             greatest(term_months // periods, 1) AS step, unnest(range(periods)) AS k
           FROM device_leases WHERE contract_type <> 2 AND start_ms > 100000 AND periods > 0),
f AS (SELECT *, start_date + to_months(CAST(k * step AS INTEGER)) AS due FROM d)
SELECT agent_id, CAST(year(due) AS INTEGER) AS due_year, COUNT(DISTINCT contract_id || '|' || serial) AS devices, COUNT(*) AS instalments,
       CAST(SUM(amount) AS DECIMAL(19,4)) AS rent
FROM f WHERE due > DATE '2019-12-31' GROUP BY ALL
