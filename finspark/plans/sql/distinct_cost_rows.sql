SELECT DISTINCT * FROM cost_ledger
