SELECT line_id, COALESCE(settled_date IS NULL AND receipt_date < DATE '2019-01-01', false) AS overdue
FROM receipt_lines
