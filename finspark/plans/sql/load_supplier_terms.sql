WITH lk AS (
  SELECT name AS vendor_name, NULLIF(t, '') AS terms_name, seq
  FROM (SELECT regexp_replace(vendor_name, '^[\s　]+|[\s　]+$', '', 'g') AS name, regexp_replace(terms_name, '^[\s　]+|[\s　]+$', '', 'g') AS t, seq,
               row_number() OVER (PARTITION BY regexp_replace(vendor_name, '^[\s　]+|[\s　]+$', '', 'g') ORDER BY seq DESC) AS rn
        FROM supplier_terms)
  WHERE rn = 1 AND name IS NOT NULL AND name <> ''
)
SELECT vendor_name, terms_name, seq FROM lk
