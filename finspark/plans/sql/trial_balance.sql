WITH chart AS (SELECT DISTINCT account_code, account_name, level FROM ledger_accounts WHERE year = 2019),
lines AS (SELECT DISTINCT voucher_id, bill_date, account_code, debit, credit FROM gl_entries WHERE bill_date < DATE '2019-07-01'),
links AS (
  WITH RECURSIVE up AS (
    SELECT account_code AS own, account_code AS total, level FROM chart
    UNION
    SELECT u.own, c.account_code, c.level FROM up u JOIN chart c
      ON u.level > 1 AND c.account_code = substr(u.total, 1, 2 * u.level) AND length(c.account_code) < length(u.total))
  SELECT DISTINCT own, total FROM up),
sums AS (
  SELECT k.total AS code,
    SUM(CASE WHEN l.bill_date < DATE '2019-06-01' THEN l.debit - l.credit ELSE 0 END) AS opening,
    SUM(CASE WHEN l.bill_date >= DATE '2019-06-01' THEN l.debit ELSE 0 END) AS debit,
    SUM(CASE WHEN l.bill_date >= DATE '2019-06-01' THEN l.credit ELSE 0 END) AS credit
  FROM lines l LEFT JOIN links k ON l.account_code = k.own GROUP BY k.total),
found AS (
  SELECT c.account_code, c.account_name, c.level, s.opening, s.debit, s.credit FROM chart c LEFT JOIN sums s ON s.code = c.account_code
  UNION ALL SELECT NULL, NULL, NULL, opening, debit, credit FROM sums WHERE code IS NULL)
SELECT account_code, account_name, level, CAST(COALESCE(opening, 0) AS DECIMAL(19,4)) AS opening,
  CAST(COALESCE(debit, 0) AS DECIMAL(19,4)) AS debit, CAST(COALESCE(credit, 0) AS DECIMAL(19,4)) AS credit,
  CAST(COALESCE(opening, 0) + COALESCE(debit, 0) - COALESCE(credit, 0) AS DECIMAL(19,4)) AS closing
FROM found
