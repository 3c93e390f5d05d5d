SELECT line_id, CAST(COALESCE(material_fee, 0) AS DECIMAL(19,4)) AS material_fee,
       CAST(COALESCE(process_fee, 0) AS DECIMAL(19,4)) AS process_fee,
       COALESCE(po_terms_name, '') AS po_terms_name,
       CASE WHEN (po_terms_code IS NULL OR regexp_replace(po_terms_code, '^[\s　]+|[\s　]+$', '', 'g') = '') THEN NULL ELSE po_terms_code END AS po_terms_code
FROM receipt_lines
