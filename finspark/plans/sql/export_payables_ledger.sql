WITH ledger AS (WITH fact AS (
  SELECT g.voucher_id, g.sign || '-' || CASE WHEN length(CAST(g.number AS VARCHAR)) >= 4 THEN CAST(g.number AS VARCHAR) ELSE lpad(CAST(g.number AS VARCHAR), 4, '0') END AS voucher_no, g.bill_date, g.memo,
         g.account_code, a.account_name, g.vendor_code, s.vendor_name, g.debit, g.credit,
         s.terms_code, s.terms_name
  FROM (SELECT DISTINCT voucher_id, sign, number, bill_date, year, memo, account_code, vendor_code, debit, credit
        FROM gl_entries WHERE vendor_code IS NOT NULL) g
  JOIN ledger_accounts a ON a.year = g.year AND a.account_code = g.account_code
  JOIN suppliers s ON s.vendor_code = g.vendor_code
),
per AS (SELECT * FROM fact WHERE bill_date >= DATE '2019-01-01' AND bill_date < DATE '2019-04-01'),
firsts AS (SELECT vendor_code, vendor_name, bill_date, voucher_id,
                  row_number() OVER (PARTITION BY vendor_code ORDER BY bill_date, voucher_id) AS rn FROM per),
ranks AS (SELECT vendor_code, vendor_name,
                 CAST(row_number() OVER (ORDER BY bill_date, voucher_id) AS INTEGER) AS vendor_rank
          FROM firsts WHERE rn = 1),
op AS (SELECT r.vendor_code,
              COALESCE((SELECT SUM(f.credit - f.debit) FROM fact f WHERE f.vendor_code = r.vendor_code
                        AND f.bill_date < DATE '2019-01-01' AND f.account_name = '人民币'), 0) AS opening
       FROM ranks r),
posts AS (SELECT p.*, CAST(row_number() OVER (PARTITION BY vendor_code ORDER BY bill_date, voucher_id) AS INTEGER) AS seq,
                 SUM(credit - debit) OVER (PARTITION BY vendor_code ORDER BY bill_date, voucher_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
          FROM per p),
tot AS (SELECT vendor_code, COUNT(*) AS n, SUM(debit) AS d, SUM(credit) AS c FROM per GROUP BY vendor_code),
rows AS (
  SELECT r.vendor_code, r.vendor_name, r.vendor_rank, 0 AS seq, 'opening' AS row_kind,
         CAST(NULL AS BIGINT) AS voucher_id, CAST(NULL AS VARCHAR) AS voucher_no, CAST(NULL AS DATE) AS bill_date,
         CAST(NULL AS VARCHAR) AS memo, CAST(NULL AS VARCHAR) AS account_code, CAST(NULL AS VARCHAR) AS account_name,
         CAST(NULL AS DECIMAL(19,4)) AS debit, CAST(NULL AS DECIMAL(19,4)) AS credit, o.opening AS balance
  FROM ranks r JOIN op o ON o.vendor_code = r.vendor_code
  UNION ALL
  SELECT p.vendor_code, p.vendor_name, r.vendor_rank, p.seq, 'posting', p.voucher_id, p.voucher_no, p.bill_date,
         p.memo, p.account_code, p.account_name, p.debit, p.credit, o.opening + p.run
  FROM posts p JOIN ranks r ON r.vendor_code = p.vendor_code JOIN op o ON o.vendor_code = p.vendor_code
  UNION ALL
  SELECT r.vendor_code, r.vendor_name, r.vendor_rank, CAST(t.n + 1 AS INTEGER), 'subtotal', NULL, NULL, NULL, NULL,
         NULL, NULL, t.d, t.c, o.opening + t.c - t.d
  FROM ranks r JOIN tot t ON t.vendor_code = r.vendor_code JOIN op o ON o.vendor_code = r.vendor_code
)
SELECT vendor_code, vendor_name, vendor_rank, CAST(seq AS INTEGER) AS seq, row_kind, voucher_id, voucher_no,
       bill_date, memo, account_code, account_name, CAST(debit AS DECIMAL(19,4)) AS debit, CAST(credit AS DECIMAL(19,4)) AS credit,
       CAST(balance AS DECIMAL(19,4)) AS balance,
       CASE WHEN balance > 0 THEN '贷' WHEN balance = 0 THEN '平' WHEN balance < 0 THEN '借' END AS direction,
       CAST(abs(balance) AS DECIMAL(19,4)) AS abs_balance
FROM rows),
years AS (SELECT DISTINCT voucher_id, year FROM gl_entries),
paths AS (WITH a AS (SELECT *, CASE WHEN level = 1 THEN account_code ELSE substr(account_code, 1, 2 * level) END AS p_code
           FROM ledger_accounts)
SELECT a.year, a.account_code, a.p_code AS parent_code, p.account_name AS parent_name,
       p.account_name || '-' || a.account_name AS path_label
FROM a LEFT JOIN ledger_accounts p ON p.year = a.year AND p.account_code = a.p_code)
SELECT l.vendor_code, l.vendor_name, l.vendor_rank, l.seq, l.row_kind, l.voucher_id, l.voucher_no, l.bill_date, l.memo, l.account_code,
  l.account_name, p.path_label AS account_path, l.debit, l.credit, l.balance, l.direction, l.abs_balance
FROM ledger l LEFT JOIN years y ON y.voucher_id = l.voucher_id LEFT JOIN paths p ON p.year = y.year AND p.account_code = l.account_code
