SELECT DISTINCT voucher_id, dept_code FROM gl_entries
WHERE dept_code IS NULL OR dept_code NOT IN ('K', 'A')
