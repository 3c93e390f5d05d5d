WITH c AS (SELECT voucher_id, COUNT(*) AS copies FROM gl_entries GROUP BY voucher_id HAVING COUNT(*) > 1),
d AS (SELECT voucher_id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM gl_entries) GROUP BY voucher_id)
SELECT c.voucher_id, c.copies, d.variants > 1 AS differing FROM c JOIN d ON d.voucher_id = c.voucher_id
