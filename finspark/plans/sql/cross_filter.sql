SELECT 'receipt_lines' AS table_name, COUNT(*) AS kept_rows FROM receipt_lines
  WHERE currency IN ('美元') AND vendor_code IN ('00000001', '00000002')
UNION ALL SELECT 'shipment_lines', COUNT(*) FROM shipment_lines WHERE currency IN ('美元')
UNION ALL SELECT 'suppliers', COUNT(*) FROM suppliers WHERE vendor_code IN ('00000001', '00000002')
UNION ALL SELECT 'gl_entries', COUNT(*) FROM gl_entries WHERE vendor_code IN ('00000001', '00000002')
UNION ALL SELECT 'device_leases', COUNT(*) FROM device_leases
