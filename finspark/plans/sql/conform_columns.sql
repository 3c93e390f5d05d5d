SELECT vendor_code AS code, vendor_name AS name, terms_name AS terms, CAST(NULL AS VARCHAR) AS region
FROM suppliers
