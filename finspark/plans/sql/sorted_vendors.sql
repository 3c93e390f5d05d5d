SELECT CAST(row_number() OVER (ORDER BY vendor_name, vendor_code) AS INTEGER) AS position, vendor_code, vendor_name
FROM suppliers
