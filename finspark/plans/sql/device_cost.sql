WITH dc AS (
  SELECT model, serial, s, n,
         CASE WHEN n = 0 THEN NULL
              WHEN s >= 0 THEN (2 * s + n) // (2 * n)
              ELSE -((2 * (-s) + n) // (2 * n)) END AS avg_micro,
         mo_number, ns_number
  FROM (SELECT model, serial, CAST(SUM(cost * 1000000) AS HUGEINT) AS s, COUNT(cost) AS n,
               MAX(mo_number) AS mo_number, MAX(ns_number) AS ns_number
        FROM stock_txns GROUP BY model, serial)
)
SELECT model, serial, CAST(CAST(avg_micro AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_cost, mo_number, ns_number
FROM dc
