WITH k AS (SELECT payer_id, invoiced, (paid_ms + 28800000) // 86400000 - (invoiced_ms + 28800000) // 86400000 AS days
           FROM instalments WHERE state = 1 AND invoiced > 0 AND paid_ms > 100000 AND invoiced_ms > 100000),
c AS (SELECT payer_id, days, SUM(SUM(invoiced)) OVER (PARTITION BY payer_id ORDER BY days) AS upto, SUM(SUM(invoiced)) OVER (PARTITION BY payer_id) AS total
      FROM k GROUP BY payer_id, days),
q AS (SELECT payer_id, MIN(days) FILTER (2 * upto >= total) AS median_days, MIN(days) FILTER (10 * upto >= 9 * total) AS p90_days FROM c GROUP BY payer_id)
SELECT k.payer_id, COUNT(*) AS instalments, CAST(SUM(k.invoiced) AS DECIMAL(19,4)) AS invoiced,
       CAST(ANY_VALUE(median_days) AS INTEGER) AS median_days, CAST(ANY_VALUE(p90_days) AS INTEGER) AS p90_days
FROM k JOIN q ON q.payer_id = k.payer_id GROUP BY k.payer_id
