SELECT 'ledger_accounts' AS table_name, COUNT(*) AS rows FROM ledger_accounts
UNION ALL SELECT 'staff', COUNT(*) FROM staff
UNION ALL SELECT 'suppliers', COUNT(*) FROM suppliers
