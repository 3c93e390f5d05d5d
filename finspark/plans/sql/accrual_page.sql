WITH schedule AS (WITH lk AS (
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
l AS (SELECT vendor_name, receipt_date, line_id, terms_name, CAST(round(CASE WHEN contains(order_no, 'WO') THEN COALESCE(process_fee, 0) * (100 + COALESCE(CAST(trunc(subcontract_tax_rate) AS BIGINT), 0)) * 0.01 ELSE COALESCE(gross, 0) END, 4) AS DECIMAL(19,4)) AS amount,
             (CASE WHEN receipt_date IS NULL THEN DATE '2019-08-15' ELSE greatest(CAST(date_trunc('month', receipt_date) + to_months(CAST((CASE terms_name WHEN '预付货款' THEN 0 WHEN '货到付款' THEN 0 WHEN '现金' THEN 0 WHEN '月结15天' THEN 15 WHEN '月结30天' THEN 30 WHEN '月结45天' THEN 45 WHEN '月结60天' THEN 60 ELSE 0 END) // 30 AS INTEGER) + 1) + INTERVAL 14 DAY AS DATE), DATE '2019-06-15') END) AS due_date
      FROM o),
nv AS (SELECT vendor_name, terms_name AS vendor_terms
       FROM (SELECT vendor_name, terms_name,
                    row_number() OVER (PARTITION BY vendor_name ORDER BY receipt_date DESC, line_id DESC) AS rn
             FROM l) WHERE rn = 1),
g AS (SELECT vendor_name, SUM(amount) AS gross FROM l GROUP BY vendor_name),
vb AS (SELECT g.vendor_name, nv.vendor_terms, g.gross,
              CASE WHEN nv.vendor_terms IN ('货到付款', '货到付款(委外)', '到付') THEN 'on_delivery'
                   WHEN nv.vendor_terms IN ('预付货款', '预付货款(委外)', '现金', '现金(委外)') THEN 'prepaid'
                   ELSE 'scheduled' END AS bucket
       FROM g JOIN nv ON g.vendor_name IS NOT DISTINCT FROM nv.vendor_name),
dd AS (SELECT DISTINCT due_date FROM l)
SELECT vb.vendor_name, vb.vendor_terms, CAST(vb.gross AS DECIMAL(19,4)) AS gross,
       CAST(CASE WHEN bucket = 'prepaid' THEN gross ELSE 0 END AS DECIMAL(19,4)) AS prepaid,
       CAST(CASE WHEN bucket = 'on_delivery' THEN gross ELSE 0 END AS DECIMAL(19,4)) AS on_delivery,
       dd.due_date,
       CAST(CASE WHEN bucket = 'scheduled' THEN COALESCE((SELECT SUM(l.amount) FROM l WHERE l.vendor_name IS NOT DISTINCT FROM vb.vendor_name AND l.due_date = dd.due_date), 0) ELSE 0 END AS DECIMAL(19,4)) AS due_amount
FROM vb CROSS JOIN dd),
vendors AS (
  SELECT vendor_name, ANY_VALUE(vendor_terms) AS vendor_terms, ROUND(MAX(gross), 2) AS gross, ROUND(MAX(prepaid), 2) AS prepaid,
    ROUND(MAX(on_delivery), 2) AS on_delivery,
    ROUND(COALESCE(SUM(CASE WHEN due_date = DATE '2019-06-15' THEN due_amount END), 0), 2) AS due_2019_06_15, ROUND(COALESCE(SUM(CASE WHEN due_date = DATE '2019-07-15' THEN due_amount END), 0), 2) AS due_2019_07_15, ROUND(COALESCE(SUM(CASE WHEN due_date = DATE '2019-08-15' THEN due_amount END), 0), 2) AS due_2019_08_15, ROUND(COALESCE(SUM(CASE WHEN due_date = DATE '2019-09-15' THEN due_amount END), 0), 2) AS due_2019_09_15
  FROM schedule GROUP BY vendor_name),
found AS (
  SELECT 'vendor' AS row_kind, vendor_name, vendor_terms, gross, prepaid, on_delivery, due_2019_06_15, due_2019_07_15, due_2019_08_15, due_2019_09_15 FROM vendors
  UNION ALL SELECT 'footer', NULL, NULL, COALESCE(SUM(gross), 0), COALESCE(SUM(prepaid), 0), COALESCE(SUM(on_delivery), 0), COALESCE(SUM(due_2019_06_15), 0), COALESCE(SUM(due_2019_07_15), 0), COALESCE(SUM(due_2019_08_15), 0), COALESCE(SUM(due_2019_09_15), 0) FROM vendors)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY row_kind DESC, vendor_name DESC NULLS LAST) AS INTEGER) AS position, row_kind, vendor_name, vendor_terms,
  CAST(gross AS DECIMAL(19,2)) AS gross, CAST(prepaid AS DECIMAL(19,2)) AS prepaid, CAST(on_delivery AS DECIMAL(19,2)) AS on_delivery, CAST(due_2019_06_15 AS DECIMAL(19,2)) AS due_2019_06_15, CAST(due_2019_07_15 AS DECIMAL(19,2)) AS due_2019_07_15, CAST(due_2019_08_15 AS DECIMAL(19,2)) AS due_2019_08_15, CAST(due_2019_09_15 AS DECIMAL(19,2)) AS due_2019_09_15
FROM found
