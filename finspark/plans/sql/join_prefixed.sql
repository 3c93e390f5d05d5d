SELECT d.contract_id, d.serial, d.model, s.txn_id AS stock_txn_id, s.cost AS stock_cost
FROM device_leases d LEFT JOIN stock_txns s ON s.model = d.model AND s.serial = d.serial
