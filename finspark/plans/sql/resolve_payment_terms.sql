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
)
SELECT vendor_code, terms_name, source FROM rp
