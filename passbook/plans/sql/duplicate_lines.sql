-- @ledger
SELECT file_id, min(line_no) AS first_line, account_id, date, narration,
    CAST(deposit - withdrawal AS DECIMAL(19,2)) AS amount, count(*) AS copies
FROM ingested
GROUP BY file_id, account_id, date, narration, ref_no, withdrawal, deposit, closing_balance, value_date
HAVING count(*) >= 2
