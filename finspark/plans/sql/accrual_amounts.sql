SELECT line_id, CAST(round(CASE WHEN contains(order_no, 'WO') THEN COALESCE(process_fee, 0) * (100 + COALESCE(CAST(trunc(subcontract_tax_rate) AS BIGINT), 0)) * 0.01 ELSE COALESCE(gross, 0) END, 4) AS DECIMAL(19,4)) AS amount FROM receipt_lines
