SELECT a.year, a.account_code FROM ledger_accounts a
WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts c
                  WHERE c.year = a.year AND c.level > 1 AND c.account_code <> a.account_code
                    AND substr(c.account_code, 1, 2 * c.level) = a.account_code)
