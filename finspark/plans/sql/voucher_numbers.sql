SELECT DISTINCT voucher_id, sign || '-' || CASE WHEN length(CAST(number AS VARCHAR)) >= 4 THEN CAST(number AS VARCHAR) ELSE lpad(CAST(number AS VARCHAR), 4, '0') END AS voucher_no FROM gl_entries
