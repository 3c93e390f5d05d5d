SELECT DISTINCT g.voucher_id, g.account_code, g.person_code, g.credit FROM gl_entries g
WHERE EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.year = g.year AND a.account_code = g.account_code AND a.by_person)
