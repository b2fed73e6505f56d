-- @ledger
SELECT d.file_id, d.line_no, d.account_id,
    CASE WHEN v.file_id IS NULL THEN 'unknown file'
         ELSE 'missing columns: ' || array_to_string(v.missing, ', ') END AS reason,
    d.txn_date, d.narration, d.withdrawal_amt, d.deposit_amt
FROM distinct_lines d LEFT JOIN validated v USING (file_id)
WHERE v.file_id IS NULL OR len(v.missing) > 0
