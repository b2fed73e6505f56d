-- @ledger
SELECT file_id, line_no, amount FROM ledger
