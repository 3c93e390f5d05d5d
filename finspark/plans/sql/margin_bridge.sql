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
i AS (
  SELECT item_code, CAST(COALESCE(SUM(quantity) FILTER (year(ship_date) = 2018), 0) * 1000000 AS HUGEINT) AS q0, CAST(COALESCE(SUM(local_net) FILTER (year(ship_date) = 2018), 0) * 10000 AS HUGEINT) AS n0, CAST(COALESCE(SUM(cost) FILTER (year(ship_date) = 2018), 0) * 10000 AS HUGEINT) AS c0, CAST(COALESCE(SUM(shipment_margin) FILTER (year(ship_date) = 2018), 0) * 10000 AS HUGEINT) AS m0, CAST(COALESCE(SUM(quantity) FILTER (year(ship_date) = 2019), 0) * 1000000 AS HUGEINT) AS q1, CAST(COALESCE(SUM(local_net) FILTER (year(ship_date) = 2019), 0) * 10000 AS HUGEINT) AS n1, CAST(COALESCE(SUM(cost) FILTER (year(ship_date) = 2019), 0) * 10000 AS HUGEINT) AS c1, CAST(COALESCE(SUM(shipment_margin) FILTER (year(ship_date) = 2019), 0) * 10000 AS HUGEINT) AS m1
  FROM m WHERE shipment_margin IS NOT NULL AND year(ship_date) IN (2018, 2019) GROUP BY item_code),
e AS (
  SELECT *, q0 > 0 AND q1 > 0 AS both_years,
    CASE WHEN q0 > 0 AND q1 > 0 THEN CAST(sign((n1 * q0 - q1 * n0)) * ((2 * abs((n1 * q0 - q1 * n0)) + 100 * q0) // (200 * q0)) AS DECIMAL(24,0)) * 0.01 ELSE 0 END AS price,
    CASE WHEN q0 > 0 AND q1 > 0 THEN CAST(sign((q1 * c0 - c1 * q0)) * ((2 * abs((q1 * c0 - c1 * q0)) + 100 * q0) // (200 * q0)) AS DECIMAL(24,0)) * 0.01 ELSE 0 END AS unit_cost,
    CAST(m1 - m0 AS DECIMAL(24,0)) * 0.0001 AS change
  FROM i)
SELECT COALESCE(item_class, '其他') AS item_class, CAST(SUM(CAST(m0 AS DECIMAL(24,0)) * 0.0001) AS DECIMAL(19,4)) AS margin_2018,
  CAST(SUM(CASE WHEN both_years THEN change - price - unit_cost ELSE 0 END) AS DECIMAL(19,4)) AS volume, CAST(SUM(price) AS DECIMAL(19,4)) AS price,
  CAST(SUM(unit_cost) AS DECIMAL(19,4)) AS unit_cost, CAST(SUM(CASE WHEN both_years THEN 0 ELSE change END) AS DECIMAL(19,4)) AS assortment,
  CAST(SUM(CAST(m1 AS DECIMAL(24,0)) * 0.0001) AS DECIMAL(19,4)) AS margin_2019
FROM e LEFT JOIN cls ON cls.item_code = e.item_code GROUP BY 1
