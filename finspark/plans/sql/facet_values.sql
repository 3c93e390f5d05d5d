SELECT DISTINCT vendor_code FROM (
  SELECT vendor_code FROM gl_entries WHERE bill_date >= DATE '2019-01-01' AND bill_date < DATE '2020-01-01'
  UNION ALL
  SELECT vendor_code FROM receipt_lines WHERE receipt_date >= DATE '2019-01-01' AND receipt_date < DATE '2020-01-01'
) WHERE vendor_code IS NOT NULL
