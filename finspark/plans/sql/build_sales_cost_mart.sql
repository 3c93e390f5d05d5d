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
)
SELECT * FROM m
