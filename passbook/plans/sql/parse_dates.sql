-- @ledger
SELECT file_id, line_no, date, value_date FROM parsed
