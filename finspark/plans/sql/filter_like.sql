SELECT DISTINCT voucher_id, memo LIKE '报销%费' ESCAPE '\' AS anchored,
       (contains(memo, '报销') OR contains(memo, '费')) AS fragments
FROM gl_entries WHERE memo IS NOT NULL
