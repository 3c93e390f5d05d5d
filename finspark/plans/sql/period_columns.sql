SELECT line_id, strftime(ship_date, '%Y') AS year_text, strftime(ship_date, '%Y%m') AS month_key,
       strftime(ship_date, '%Y-%m') AS month_text, strftime(ship_date, '%Y-%m-%d') AS day_text
FROM shipment_lines
