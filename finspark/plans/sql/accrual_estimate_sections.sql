WITH accrual AS (WITH lk AS (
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
)
SELECT line_id,
       CASE WHEN warehouse_name = '委外仓' THEN 'subcontract' ELSE 'purchase' END AS kind,
       CAST(CASE WHEN warehouse_name = '委外仓' THEN COALESCE(process_fee, 0) ELSE COALESCE(provisional, 0) END AS DECIMAL(19,4)) AS estimate,
       COALESCE(terms_name = '预付货款', false) AS prepaid,
       (CASE WHEN day((receipt_date + CAST((CASE terms_name WHEN '预付货款' THEN 0 WHEN '货到付款' THEN 0 WHEN '现金' THEN 0 WHEN '月结15天' THEN 15 WHEN '月结30天' THEN 30 WHEN '月结45天' THEN 45 WHEN '月结60天' THEN 60 ELSE 0 END) AS INTEGER))) <= 15 THEN make_date(year((receipt_date + CAST((CASE terms_name WHEN '预付货款' THEN 0 WHEN '货到付款' THEN 0 WHEN '现金' THEN 0 WHEN '月结15天' THEN 15 WHEN '月结30天' THEN 30 WHEN '月结45天' THEN 45 WHEN '月结60天' THEN 60 ELSE 0 END) AS INTEGER))), month((receipt_date + CAST((CASE terms_name WHEN '预付货款' THEN 0 WHEN '货到付款' THEN 0 WHEN '现金' THEN 0 WHEN '月结15天' THEN 15 WHEN '月结30天' THEN 30 WHEN '月结45天' THEN 45 WHEN '月结60天' THEN 60 ELSE 0 END) AS INTEGER))), 15) ELSE CAST(date_trunc('month', (receipt_date + CAST((CASE terms_name WHEN '预付货款' THEN 0 WHEN '货到付款' THEN 0 WHEN '现金' THEN 0 WHEN '月结15天' THEN 15 WHEN '月结30天' THEN 30 WHEN '月结45天' THEN 45 WHEN '月结60天' THEN 60 ELSE 0 END) AS INTEGER))) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE) END) AS due_date
FROM o),
sections AS (SELECT * FROM (VALUES ('purchase', true), ('purchase', false), ('subcontract', true), ('subcontract', false)) v(kind, prepaid))
SELECT s.kind, s.prepaid, COUNT(a.line_id) AS lines, CAST(COALESCE(SUM(a.estimate), 0) AS DECIMAL(19,4)) AS estimate
FROM sections s LEFT JOIN accrual a ON a.kind = s.kind AND a.prepaid = s.prepaid GROUP BY s.kind, s.prepaid
