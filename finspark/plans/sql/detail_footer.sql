WITH d AS (SELECT line_id, quantity, net, tax, gross FROM receipt_lines
           WHERE receipt_date >= DATE '2019-06-01' AND receipt_date < DATE '2019-07-01')
SELECT 'detail' AS row_kind, line_id, quantity, net, tax, gross FROM d
UNION ALL
SELECT 'footer', NULL, CAST(round(COALESCE(SUM(quantity), 0), 3) AS DECIMAL(18,6)),
       CAST(round(COALESCE(SUM(net), 0), 3) AS DECIMAL(19,4)), CAST(round(COALESCE(SUM(tax), 0), 3) AS DECIMAL(19,4)),
       CAST(round(COALESCE(SUM(gross), 0), 3) AS DECIMAL(19,4))
FROM d
