WITH s AS (SELECT CASE WHEN customer_overseas OR customer_class = '02001' THEN '国外' ELSE '国内' END AS region,
                  item_class_code, net FROM shipment_lines),
rows AS (
  SELECT 'grand_total' AS row_kind, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS item_class_code,
         SUM(net) AS net, COUNT(*) AS lines, 0 AS o1, CAST(NULL AS VARCHAR) AS k1, 0 AS o2, CAST(NULL AS VARCHAR) AS k2
  FROM s HAVING COUNT(*) > 0
  UNION ALL
  SELECT 'region_total', region, NULL, SUM(net), COUNT(*), 1, region, 0, NULL FROM s GROUP BY region
  UNION ALL
  SELECT 'class', region, item_class_code, SUM(net), COUNT(*), 1, region,
         CASE WHEN item_class_code IS NULL THEN 2 ELSE 1 END, item_class_code
  FROM s GROUP BY region, item_class_code
)
SELECT CAST(row_number() OVER (ORDER BY o1, k1, o2, k2) AS INTEGER) AS position, row_kind, region, item_class_code,
       CAST(net AS DECIMAL(19,4)) AS net, lines
FROM rows
