WITH m AS (
  SELECT DISTINCT s.line_id, s.shipment_no, s.ship_date, strftime(s.ship_date, '%Y-%m') AS month, s.customer_code,
         s.customer_name, s.currency, s.item_code, s.item_name, s.item_class_code, s.quantity, s.net, s.local_net,
         s.settled, s.discount, s.invoiced_qty, s.invoiced,
         CAST(s.quantity - s.invoiced_qty AS DECIMAL(18,6)) AS uninvoiced_qty,
         CAST(round(CAST(s.quantity - s.invoiced_qty AS DECIMAL(38,6)) * s.unit_price, 4) AS DECIMAL(19,4)) AS uninvoiced,
         s.invoiced AS collected,
         CAST(round(CAST(s.quantity AS DECIMAL(38,6)) * s.unit_price - s.invoiced, 4) AS DECIMAL(19,4)) AS uncollected,
         c.unit_cost,
         CAST(round(CAST(c.unit_cost AS DECIMAL(38,6)) * s.quantity, 4) AS DECIMAL(19,4)) AS cost,
         CAST(round(s.local_net - CAST(c.unit_cost AS DECIMAL(38,6)) * s.quantity, 4) AS DECIMAL(19,4)) AS shipment_margin,
         CAST(round(s.invoiced - CAST(c.unit_cost AS DECIMAL(38,6)) * s.invoiced_qty, 4) AS DECIMAL(19,4)) AS collected_margin,
         CAST(COALESCE(c.process_fee, 0) AS DECIMAL(19,4)) AS process_fee, CAST(COALESCE(c.material_fee, 0) AS DECIMAL(19,4)) AS material_fee,
         CASE WHEN s.customer_overseas OR s.customer_class = '02001' THEN '国外' ELSE '国内' END AS region
  FROM shipment_lines s JOIN cost_ledger c ON c.cost_key = s.cost_key
  WHERE s.customer_code <> '' AND s.order_line_id IS NOT NULL AND s.item_class_code IS NOT NULL
),
cls AS (
  SELECT item_code,
         CASE WHEN COUNT(*) = 1 THEN (CASE WHEN NOT (MIN(class2) IS NULL OR regexp_replace(MIN(class2), '^[\s　]+|[\s　]+$', '', 'g') = '') THEN MIN(class2) ELSE MIN(class1) END)
              ELSE '其他' END AS item_class
  FROM item_classes GROUP BY item_code
),
r AS (SELECT region, customer_code, COALESCE(item_class, '其他') AS item_class, SUM(COALESCE(quantity, 0)) AS quantity,
        SUM(COALESCE(net, 0)) AS net, SUM(COALESCE(shipment_margin, 0)) AS margin
      FROM m LEFT JOIN cls ON cls.item_code = m.item_code GROUP BY ALL),
t AS (SELECT *, SUM(margin) OVER (PARTITION BY region) AS region_margin, SUM(margin) OVER (PARTITION BY region, customer_code) AS customer_margin FROM r),
every AS (
  SELECT 'class' AS row_kind, region, customer_code, item_class, quantity, net, margin, 1 AS top, region_margin, 0 AS bottom, customer_margin FROM t
  UNION ALL SELECT 'region_total', region, NULL, NULL, SUM(quantity), SUM(net), SUM(margin), 1, SUM(margin), 1, NULL FROM r GROUP BY region
  UNION ALL SELECT 'grand_total', NULL, NULL, NULL, SUM(quantity), SUM(net), SUM(margin), 0, NULL, 0, NULL FROM r HAVING COUNT(*) > 0)
SELECT row_number() OVER (ORDER BY top, region_margin DESC, region, bottom, customer_margin DESC, customer_code, margin DESC, item_class) AS position,
  row_kind, region, customer_code, item_class, CAST(quantity AS DECIMAL(18,6)) AS quantity, CAST(net AS DECIMAL(19,4)) AS net, CAST(margin AS DECIMAL(19,4)) AS margin
FROM every
