-- @ledger
SELECT account_id, rank, file_id, line_no, date, narration, amount FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY date, file_id, line_no) AS INTEGER) AS rank
    FROM ledger) WHERE rank <= 5
