WITH a AS (SELECT *, CASE WHEN level = 1 THEN account_code ELSE substr(account_code, 1, 2 * level) END AS p_code
           FROM ledger_accounts)
SELECT a.year, a.account_code, a.p_code AS parent_code, p.account_name AS parent_name,
       p.account_name || '-' || a.account_name AS path_label
FROM a LEFT JOIN ledger_accounts p ON p.year = a.year AND p.account_code = a.p_code
