SELECT vendor_code,
       CAST(COALESCE(SUM(CASE WHEN warehouse_name = '委外仓' THEN gross END), 0) AS DECIMAL(19,4)) AS sub_gross,
       COUNT(CASE WHEN settled_date IS NULL THEN 1 END) AS open_lines, COUNT(*) AS lines
FROM receipt_lines GROUP BY vendor_code
