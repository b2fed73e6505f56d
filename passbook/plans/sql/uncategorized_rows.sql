-- @ledger
SELECT account_id, rank, date, narration, amount FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY date, file_id, line_no) AS INTEGER) AS rank
    FROM enriched WHERE category = 'Uncategorized') WHERE rank <= 10
