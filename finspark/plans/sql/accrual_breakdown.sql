WITH lk AS (
  SELECT name AS vendor_name, NULLIF(t, '') AS terms_name, seq
  FROM (SELECT regexp_replace(vendor_name, '^[\s　]+|[\s　]+$', '', 'g') AS name, regexp_replace(terms_name, '^[\s　]+|[\s　]+$', '', 'g') AS t, seq,
               row_number() OVER (PARTITION BY regexp_replace(vendor_name, '^[\s　]+|[\s　]+$', '', 'g') ORDER BY seq DESC) AS rn
        FROM supplier_terms)
  WHERE rn = 1 AND name IS NOT NULL AND name <> ''
),
vt AS (
  SELECT s.vendor_code, s.vendor_name, s.terms_code AS v_code, s.terms_name AS v_name,
         s.verified_terms_code AS w_code, s.verified_terms_name AS w_name, lk.terms_name AS lk_terms
  FROM suppliers s LEFT JOIN lk ON lk.vendor_name = regexp_replace(s.vendor_name, '^[\s　]+|[\s　]+$', '', 'g')
),
rt AS (
  SELECT r.*, vt.vendor_name, vt.lk_terms, vt.v_code, vt.w_code,
         CASE WHEN NOT (r.po_terms_code IS NULL OR regexp_replace(r.po_terms_code, '^[\s　]+|[\s　]+$', '', 'g') = '') THEN r.po_terms_code
              WHEN (r.subcontract_terms_code IS NULL OR regexp_replace(r.subcontract_terms_code, '^[\s　]+|[\s　]+$', '', 'g') = '') THEN vt.v_code ELSE vt.w_code END AS terms_code,
         CASE WHEN NOT (r.po_terms_code IS NULL OR regexp_replace(r.po_terms_code, '^[\s　]+|[\s　]+$', '', 'g') = '') THEN r.po_terms_name
              WHEN (r.subcontract_terms_code IS NULL OR regexp_replace(r.subcontract_terms_code, '^[\s　]+|[\s　]+$', '', 'g') = '') THEN vt.v_name ELSE vt.w_name END AS paired_name
  FROM receipt_lines r LEFT JOIN vt ON vt.vendor_code = r.vendor_code
),
rtn AS (
  SELECT *, CASE WHEN NOT (terms_code IS NULL OR regexp_replace(terms_code, '^[\s　]+|[\s　]+$', '', 'g') = '') THEN COALESCE(paired_name, lk_terms, '')
                 ELSE COALESCE(lk_terms, '') END AS terms_name
  FROM rt
),
o AS (
  SELECT * REPLACE (COALESCE(material_fee, 0) AS material_fee, COALESCE(process_fee, 0) AS process_fee)
  FROM rtn
  WHERE settled_date IS NULL AND booked_date IS NULL AND warehouse_name IS NOT NULL
    AND warehouse_name <> '资产仓' AND receipt_date < DATE '2019-07-01'
),
a AS (SELECT vendor_name, net, contains(order_no, 'WO') AS wo, CAST(round(CASE WHEN contains(order_no, 'WO') THEN COALESCE(process_fee, 0) * (100 + COALESCE(CAST(trunc(subcontract_tax_rate) AS BIGINT), 0)) * 0.01 ELSE COALESCE(gross, 0) END, 4) AS DECIMAL(19,4)) AS amount FROM o)
SELECT vendor_name,
       CAST(COALESCE(SUM(CASE WHEN wo IS NULL OR NOT wo THEN amount END), 0) AS DECIMAL(19,4)) AS purchased,
       CAST(COALESCE(SUM(CASE WHEN wo THEN amount END), 0) AS DECIMAL(19,4)) AS subcontracted,
       CAST(COALESCE(SUM(net), 0) AS DECIMAL(19,4)) AS net_total
FROM a GROUP BY vendor_name
