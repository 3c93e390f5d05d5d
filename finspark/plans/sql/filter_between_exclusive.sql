SELECT line_id, quantity FROM shipment_lines WHERE quantity > 10 AND quantity < 100
