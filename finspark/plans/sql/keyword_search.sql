SELECT line_id FROM receipt_lines
WHERE (contains(item_name, '轴承') OR contains(spec, '轴承') OR contains(order_no, '轴承'))
  AND currency = '人民币'
