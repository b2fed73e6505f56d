-- @ledger
SELECT file_id, line_no, month FROM ledger
