SELECT year, account_code, account_name, account_class FROM ledger_accounts
WHERE year IN (2018, 2019) AND by_dept AND account_class IN ('损益', '成本')
