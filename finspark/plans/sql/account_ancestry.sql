WITH RECURSIVE anc(year, account_code, ancestor_code, anc_level, depth) AS (
  SELECT year, account_code, account_code, level, 0 FROM ledger_accounts
  UNION ALL
  SELECT a.year, a.account_code, p.account_code, p.level, a.depth + 1
  FROM anc a JOIN ledger_accounts p
    ON p.year = a.year AND p.account_code = substr(a.ancestor_code, 1, 2 * a.anc_level)
  WHERE a.anc_level > 1 AND 2 * a.anc_level < length(a.ancestor_code)
)
SELECT year, account_code, ancestor_code, CAST(depth AS INTEGER) AS depth FROM anc
