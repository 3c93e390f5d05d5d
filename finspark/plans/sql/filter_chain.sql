SELECT line_id FROM receipt_lines
WHERE (COALESCE(warehouse_name = '委外仓', false) OR COALESCE(currency = '美元', false))
  AND COALESCE(quantity < 0, false)
