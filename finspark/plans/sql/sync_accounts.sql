SELECT * FROM ledger_accounts
