SELECT DISTINCT voucher_id, bill_date, account_code, credit FROM gl_entries
WHERE bill_date >= DATE '2018-11-01' AND bill_date < DATE '2019-03-01'
