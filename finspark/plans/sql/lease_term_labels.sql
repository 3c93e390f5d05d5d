SELECT DISTINCT term_months, CAST(term_months // 12 AS VARCHAR) || '年' || CASE WHEN term_months % 12 <> 0 THEN CAST(term_months AS VARCHAR) ELSE '' END || '期' AS label FROM device_leases
