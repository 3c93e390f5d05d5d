WITH lk AS (
  SELECT name AS vendor_name, NULLIF(t, '') AS terms_name, seq
  FROM (SELECT regexp_replace(vendor_name, '^[\s　]+|[\s　]+$', '', 'g') AS name, regexp_replace(terms_name, '^[\s　]+|[\s　]+$', '', 'g') AS t, seq,
               row_number() OVER (PARTITION BY regexp_replace(vendor_name, '^[\s　]+|[\s　]+$', '', 'g') ORDER BY seq DESC) AS rn
        FROM supplier_terms)
  WHERE rn = 1 AND name IS NOT NULL AND name <> ''
),
rv AS (
  SELECT s.vendor_code, s.terms_name AS own, lk.terms_name AS lk_terms, NOT (s.terms_code IS NULL OR regexp_replace(s.terms_code, '^[\s　]+|[\s　]+$', '', 'g') = '') AS has_code
  FROM suppliers s LEFT JOIN lk ON lk.vendor_name = regexp_replace(s.vendor_name, '^[\s　]+|[\s　]+$', '', 'g')
),
rp AS (
  SELECT vendor_code,
         CASE WHEN has_code THEN COALESCE(own, lk_terms, '') ELSE COALESCE(lk_terms, own, '') END AS terms_name,
         CASE WHEN has_code THEN (CASE WHEN own IS NOT NULL THEN 'agreement' WHEN lk_terms IS NOT NULL THEN 'lookup' ELSE 'none' END)
              ELSE (CASE WHEN lk_terms IS NOT NULL THEN 'lookup' WHEN own IS NOT NULL THEN 'existing' ELSE 'none' END) END AS source
  FROM rv
),
fact AS (
  SELECT g.voucher_id, g.sign || '-' || CASE WHEN length(CAST(g.number AS VARCHAR)) >= 4 THEN CAST(g.number AS VARCHAR) ELSE lpad(CAST(g.number AS VARCHAR), 4, '0') END AS voucher_no, g.bill_date, g.memo,
         g.account_code, a.account_name, g.vendor_code, s.vendor_name, g.debit, g.credit,
         s.terms_code, s.terms_name
  FROM (SELECT DISTINCT voucher_id, sign, number, bill_date, year, memo, account_code, vendor_code, debit, credit
        FROM gl_entries WHERE vendor_code IS NOT NULL) g
  JOIN ledger_accounts a ON a.year = g.year AND a.account_code = g.account_code
  JOIN suppliers s ON s.vendor_code = g.vendor_code
)
SELECT f.voucher_id, f.vendor_code, f.bill_date, f.debit, f.credit, rp.terms_name,
       (CASE WHEN f.bill_date IS NULL THEN DATE '2019-05-15' ELSE greatest(CAST(date_trunc('month', f.bill_date) + to_months(CAST((CASE rp.terms_name WHEN '预付货款' THEN 0 WHEN '货到付款' THEN 0 WHEN '现金' THEN 0 WHEN '月结15天' THEN 15 WHEN '月结30天' THEN 30 WHEN '月结45天' THEN 45 WHEN '月结60天' THEN 60 ELSE 0 END) // 30 AS INTEGER) + 1) + INTERVAL 14 DAY AS DATE), DATE '2019-03-15') END) AS due_date
FROM fact f LEFT JOIN rp ON rp.vendor_code = f.vendor_code
WHERE f.bill_date >= DATE '2019-01-01' AND f.bill_date < DATE '2019-04-01'
