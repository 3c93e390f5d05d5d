SELECT DISTINCT voucher_id, CAST(credit - debit AS DECIMAL(19,4)) AS effect,
       CAST(length(COALESCE(memo, '')) AS BIGINT) AS memo_chars
FROM gl_entries
