WITH p AS (SELECT received, to_timestamp(paid_ms / 1000.0) AS paid FROM instalments WHERE state = 1 AND received IS NOT NULL AND paid_ms > 100000),
b AS (SELECT CAST(timezone('Asia/Shanghai', paid) AS DATE) AS day, received AS branch, 0 AS head_office FROM p
      UNION ALL SELECT CAST(timezone('America/New_York', paid) AS DATE), 0, received FROM p)
SELECT day, CAST(SUM(branch) AS DECIMAL(19,4)) AS branch, CAST(SUM(head_office) AS DECIMAL(19,4)) AS head_office,
       CAST(SUM(SUM(head_office) - SUM(branch)) OVER (ORDER BY day) AS DECIMAL(19,4)) AS ahead
FROM b GROUP BY day
