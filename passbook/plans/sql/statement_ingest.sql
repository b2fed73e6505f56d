-- @ledger
SELECT account_id, file_id, line_no, date, month, narration, ref_no, withdrawal, deposit, amount, direction, closing_balance, value_date FROM ingested
