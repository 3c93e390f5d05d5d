SELECT line_id, unit_price, currency FROM shipment_lines
WHERE unit_price >= 500 AND currency <> '人民币'
