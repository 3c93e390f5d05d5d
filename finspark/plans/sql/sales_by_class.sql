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
r AS (SELECT COALESCE(cls.item_class, '其他') AS item_class, m.item_code, m.item_name, CAST(date_trunc('month', m.ship_date) AS DATE) AS month,
             m.quantity, m.settled, m.cost, m.net, m.shipment_margin
      FROM m LEFT JOIN cls ON cls.item_code = m.item_code
      WHERE m.ship_date >= DATE '2019-01-01' AND m.ship_date < DATE '2019-07-01'),
groups AS (
  SELECT DISTINCT 'item' AS row_kind, item_class, item_code, item_name FROM r
  UNION ALL SELECT DISTINCT 'class_total', item_class, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM r
  UNION ALL SELECT DISTINCT 'grand_total', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM r
),
periods AS (SELECT CAST(x AS DATE) AS month FROM range(DATE '2019-01-01', DATE '2019-07-01', INTERVAL 1 MONTH) t(x)
            UNION ALL SELECT CAST(NULL AS DATE)),
sums AS (
  SELECT g.row_kind, g.item_class, g.item_code, g.item_name, p.month,
         SUM(r.quantity) AS quantity, SUM(r.settled) AS settled, SUM(r.cost) AS cost, SUM(r.net) AS net,
         SUM(r.shipment_margin) AS shipment_margin
  FROM groups g CROSS JOIN periods p
  LEFT JOIN r ON (g.row_kind = 'grand_total'
                  OR (r.item_class = g.item_class
                      AND (g.row_kind = 'class_total'
                           OR (r.item_code = g.item_code AND r.item_name IS NOT DISTINCT FROM g.item_name))))
             AND (p.month IS NULL OR r.month = p.month)
  GROUP BY g.row_kind, g.item_class, g.item_code, g.item_name, p.month
)
SELECT row_kind, item_class, item_code, item_name, month, CAST(trunc(COALESCE(quantity, 0)) AS BIGINT) AS quantity,
       CAST(round(COALESCE(settled, 0), 2) AS DECIMAL(19,2)) AS settled, CAST(round(COALESCE(cost, 0), 2) AS DECIMAL(19,2)) AS cost, CAST(round(COALESCE(net, 0), 2) AS DECIMAL(19,2)) AS net, CAST(round(COALESCE(shipment_margin, 0), 2) AS DECIMAL(19,2)) AS shipment_margin
FROM sums
